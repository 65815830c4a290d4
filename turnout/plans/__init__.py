"""Batch jobs that combine the operators and write to an output folder."""
