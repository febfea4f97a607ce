"""Process mining, risk models and dispatch support for service-desk incident logs, on Spark."""

__version__ = "0.1.0"
