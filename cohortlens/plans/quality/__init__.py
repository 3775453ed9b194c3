"""Quality control and normalization of the matrix."""
