"""Readers and writers. Paths may be any URI supported by Spark's Hadoop file systems."""
