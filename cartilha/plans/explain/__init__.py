"""Explainability jobs for the gradient-boosted model."""
