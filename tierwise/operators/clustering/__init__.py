"""Four clustering algorithms for rated customers, and the metrics used to compare them.

Spark partitions, shuffles and aggregates the points; NumPy computes distances within each task.
Only model-sized state, such as centroids and seeds, is collected to the driver.
"""
