"""Analyses implemented as DataFrame transformations.

Most are lazy and only build a query plan. Those that reuse an intermediate result materialize it
eagerly in the shared scratch directory to avoid rescanning the inputs.
"""
