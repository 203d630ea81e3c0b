"""Tests for the text operators. All texts, pages, lists and chat turns here are synthetic."""
