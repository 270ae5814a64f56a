"""Structured Streaming jobs that incrementally update the batch results as lines and files arrive.

No job sets a watermark: duplicates must be dropped and late lines must be counted, however late
they arrive. A job's state therefore grows with the number of distinct lines it has seen, and is
distributed across all partitions by line content.
"""
