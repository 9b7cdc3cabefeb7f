"""End-to-end jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; shared upstream work (clean snapshot, feature
table, splits, fitted models) is built once per session and data folder by
:class:`ratecraft.plans.study.RatingStudy` and written below the shared
checkpoint folder.
"""
