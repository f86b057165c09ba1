"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse, or a directory containing ``raw_patients.parquet``, ``raw_providers.parquet`` and
``raw_vaccinations.parquet``. Ingestion queries also need ``landing_lines.parquet`` there. It is never modified.
Queries that write tables create a new warehouse under ``spark.checkpoint.dir`` and return rows read back
from that warehouse.
"""
