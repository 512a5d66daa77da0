"""Spark jobs that turn a feed of RSVPs into lookup tables, reports, audits and models."""

__version__ = "0.1.0"
