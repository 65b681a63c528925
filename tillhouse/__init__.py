"""A PySpark retail order warehouse that cleans raw exports and builds a star schema and reports."""

__version__ = "0.1.0"
