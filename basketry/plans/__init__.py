"""End-to-end jobs over a data folder.

Every public job takes ``(spark, data_dir)`` plus keyword parameters, reads the
shop's Parquet tables from ``data_dir`` and returns a lazy DataFrame.
"""
