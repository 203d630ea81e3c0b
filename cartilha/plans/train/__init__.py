"""Fitting, comparing, tuning and publishing the literacy models."""
