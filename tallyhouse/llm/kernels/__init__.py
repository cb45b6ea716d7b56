"""Vectorized kernels that run inside Spark tasks, on bounded slices of each partition."""
