"""Jobs that train models on the expression matrix."""
