"""Batch jobs that compose the operators and write to an ``OutputFolder``."""
