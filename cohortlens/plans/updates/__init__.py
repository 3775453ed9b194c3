"""Merging new releases, readings, diagnoses and samples into stored state."""
