"""Whole jobs and named queries over a data folder of Parquet tables."""
