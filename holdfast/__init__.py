"""Member retention analytics on Spark: features, churn models and profit-optimised call lists."""

__version__ = "0.1.0"
