"""Basketball results, form and forecasts on Spark."""

__version__ = "0.1.0"
