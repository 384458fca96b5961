"""Batch jobs that maintain tables under an output folder. Each is safe to rerun if interrupted."""
