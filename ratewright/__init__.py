"""Collect macro-economic series, forecast exchange rates and advise on timing, on Apache Spark."""

__version__ = "0.1.0"
