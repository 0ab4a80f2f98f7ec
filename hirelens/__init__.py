"""Job-market analytics on Spark, from crawled job-board pages to dashboard tables."""

__version__ = "0.1.0"
