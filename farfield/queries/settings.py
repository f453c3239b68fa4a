"""Default parameters for the built-in queries. The operators also accept other values."""

# An outlier has at most M points, itself included, within distance D.
D = 2.5
M = 10

# Distance threshold used in place of D for the 16-dimensional feature vectors.
VECTOR_D = 1.5

# Clustering selects K centers from candidates computed on L partitions of the input.
K = 50
L = 64
