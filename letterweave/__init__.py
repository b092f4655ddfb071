"""Metadata quality and source overlap analysis for correspondence networks, on Apache Spark."""

__version__ = "0.2.0"
