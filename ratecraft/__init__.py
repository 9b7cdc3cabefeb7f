"""ratecraft: rating analytics and rating prediction on Apache Spark.

The package turns raw member-rating deliveries and a title catalogue into a clean
rating snapshot, profiles it, derives time and genre features, makes seeded
stratified splits that handle unseen members and titles, and fits, tunes and
compares rating predictors -- from a global mean through regularized item, user and
review-lag effects to matrix factorization -- as Spark DataFrame jobs.

Sub-packages:
    sources    readers and writers (Parquet tables, delimited text lines, zip bundles)
    functions  column expressions (time, title parsing, hashing, error metrics)
    operators  DataFrame -> DataFrame building blocks (cleaning, joins, splits, models)
    plans      end-to-end jobs that read the tables of a data folder
    streaming  Structured Streaming jobs over rating and catalogue deliveries
"""

__version__ = "0.1.0"
