"""Per-sample cluster scores and their summary statistics."""
