"""Click prediction, bidding and drift monitoring for advertising logs, on Spark."""

__version__ = "0.1.0"
