"""Plinth: Spark jobs that turn crawled property listings into clean tables, price models and recommendations."""

__version__ = "0.1.0"
