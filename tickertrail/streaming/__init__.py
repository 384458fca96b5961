"""Structured Streaming jobs whose output tables are independent of arrival order and restarts."""
