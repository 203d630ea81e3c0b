"""Read source tables and write job outputs."""
