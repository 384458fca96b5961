"""Shared column expressions for tickers, timestamps, prices and JSON."""
