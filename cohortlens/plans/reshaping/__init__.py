"""Splitting, transposing and pivoting the matrix."""
