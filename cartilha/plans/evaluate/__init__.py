"""Evaluate an input file of precomputed pupil scores."""
