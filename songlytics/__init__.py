"""Analytics over delivered music catalog files, built on Spark DataFrames."""

__version__ = "0.1.0"
