"""Spark jobs for star-rated reviews: prepare, validate, train, score and monitor."""

__version__ = "0.1.0"
