"""Build, audit and store the feature table and related tables."""
