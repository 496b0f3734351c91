"""Readers and writers: Parquet tables, landed JSON lines, the prediction CSV
export and the model folder."""
