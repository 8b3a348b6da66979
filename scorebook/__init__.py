"""A baseball analytics warehouse on Apache Spark: models, metrics, data tests, feeds and analyses."""

__version__ = "0.1.0"
