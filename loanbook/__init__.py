"""Loan warehouse, data-quality checks and credit-risk analytics on PySpark."""

__version__ = "0.1.0"
