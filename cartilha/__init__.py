"""Literacy risk analytics on Spark, from student test records to municipality-level reporting."""

__version__ = "0.2.0"
