"""Ingest, maintain and analyse the public activity log of a code-hosting site on Spark."""

__version__ = "0.1.0"
