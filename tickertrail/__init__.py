"""Spark pipelines that compute stock returns since an account first mentioned each ticker."""

__version__ = "0.1.0"
