"""Enrich product-image catalogs with palettes, feature vectors and labels on Spark."""

__version__ = "0.1.0"
