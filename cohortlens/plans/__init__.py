"""Batch jobs, grouped by topic.

A job takes a SparkSession and either a study directory (see ``cohortlens.sources.study``) or raw
file paths, and returns a DataFrame. Jobs that write output also take ``output_dir``, which defaults
to a new directory in the shared workspace.
"""
