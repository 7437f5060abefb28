"""A Spark-based ledger of advertising delivery by day, project and ad slot."""

__version__ = "0.1.0"
