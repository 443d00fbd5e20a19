"""Price recommendations for flats on Apache Spark: ingest listings, train models, score requests."""

__version__ = "0.1.0"
