"""PySpark back-office data jobs for a multi-currency bank."""

__version__ = "0.1.0"
