"""Cartmill: loading, validating and analysing e-commerce tables with Apache Spark."""

__version__ = "0.2.0"
