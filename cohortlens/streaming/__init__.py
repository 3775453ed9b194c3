"""Structured Streaming jobs.

Each job provides a builder that turns a streaming DataFrame into a configured writer, which can be
started with any trigger, and a runner that processes all available data in a study table and
returns the result. The checkpoint is stored in ``output_dir``: rerunning a job with the same
directory resumes it without losing or duplicating input.
"""
