"""Plain PySpark ETL from retail purchase files to a star schema, with downstream reports and models."""

__version__ = "0.1.0"
