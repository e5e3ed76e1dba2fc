"""Batch jobs. Most take a SparkSession and a directory of Parquet tables and return a DataFrame."""
