"""DataFrame -> DataFrame building blocks: cleaning, joins, features, splits, models."""
