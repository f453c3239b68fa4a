"""Clustering and outlier operators. Points are DataFrames with ``point_id`` and ``coords``."""
