"""Starcast predicts users' star ratings for businesses using Apache Spark."""

__version__ = "0.1.0"
