"""Whole jobs over a folder of tables; every job takes (spark, tables_dir) and returns a DataFrame."""
