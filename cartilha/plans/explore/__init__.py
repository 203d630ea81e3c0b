"""Exploratory data analysis: completeness, literacy rates, inequality and target gaps."""
