"""Train, evaluate and serve malicious URL classifiers on Spark."""

__version__ = "0.1.0"
