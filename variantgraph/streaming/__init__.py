"""Continuous and incremental maintenance of the relation table and the variability report."""
