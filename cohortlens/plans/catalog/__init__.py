"""Jobs that analyse the cluster catalogue."""
