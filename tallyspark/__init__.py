"""Marketplace order, ad-material and video analytics as Spark DataFrame jobs."""

__version__ = "0.1.0"
