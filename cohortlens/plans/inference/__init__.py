"""Statistical inference and sensitivity analysis for case-control differences."""
