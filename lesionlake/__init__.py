"""Spark jobs for labelled skin images, from ingestion to model serving."""

__version__ = "0.1.0"
