"""A retail sales warehouse on PySpark: staging loads, a star schema, reports and an audit log."""

__version__ = "0.1.0"
