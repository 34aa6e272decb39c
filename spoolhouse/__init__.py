"""Incremental lakehouse loading and fabrication reporting on Apache Spark."""

__version__ = "0.1.0"
