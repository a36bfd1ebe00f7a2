"""Bronze, silver and gold tables for an online marketplace, built with PySpark."""

__version__ = "0.1.0"
