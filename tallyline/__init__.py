"""Spark reports, tables and analyses over delimited movie, rating, trip and video files."""

__version__ = "0.1.0"
