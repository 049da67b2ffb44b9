"""Commerce analytics on Spark: event streams, fraud alerts, warehouse models and reports."""

__version__ = "0.1.0"
