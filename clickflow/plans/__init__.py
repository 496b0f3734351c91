"""End-to-end batch jobs and reports. Entry points take the SparkSession and
a table folder (one ``<table>.parquet`` dataset per table) and return a
DataFrame; the DataFrame-level logic lives in :mod:`clickflow.operators`."""
