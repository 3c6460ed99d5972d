"""Product, revenue and retail analytics as Spark DataFrame jobs."""

__version__ = "0.1.0"
