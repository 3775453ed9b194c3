"""Jobs that rank gene clusters by upregulation in cases."""
