"""Streaming and batch analytics for exchange trades on Apache Spark.

Trades from an exchange feed are published to message topics and aggregated into *bars*: one row of
measures per symbol and time window. Bars are stored in four metric logs, which are read by the
dashboard queries, audits, indicators and models.
"""

__version__ = "0.1.0"
