"""Prepare model input from the feature table: splits, samples, folds and encodings."""
