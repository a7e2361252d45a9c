"""Behaviour log and real-time data warehouse jobs built on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
