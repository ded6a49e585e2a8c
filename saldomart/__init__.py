"""Ledger warehouse and financial reporting on Spark."""

__version__ = "0.1.0"
