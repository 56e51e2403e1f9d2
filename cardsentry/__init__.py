"""Card fraud analytics on Spark, from raw transaction files to a scored, governed reporting table."""

__version__ = "0.2.0"
