"""Readers and writers for raw inputs, tables, the CSV report and databases."""
