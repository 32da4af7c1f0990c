"""Payment reliability analytics on Spark: where payments fail, why, and what it costs."""

__version__ = "0.1.0"
