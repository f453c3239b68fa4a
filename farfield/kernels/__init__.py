"""Vectorized NumPy kernels that operators run on the bounded set of rows in a single task."""
