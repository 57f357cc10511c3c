"""Spark data pipelines for a peer-to-peer crypto trading desk."""

__version__ = "0.1.0"
