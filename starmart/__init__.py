"""Build, refresh and audit a sales star schema with PySpark."""

__version__ = "0.1.0"
