"""Training, selecting and explaining classifiers.

Many rows share the same feature values, so this package works on aggregated class counts: one row
per distinct combination with its positive and negative counts (see
``operators.reshape.aggregate_class_counts``).
"""
