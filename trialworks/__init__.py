"""Train, evaluate and statistically compare binary classifiers on Spark."""

__version__ = "0.1.0"
