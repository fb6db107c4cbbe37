"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.sources import schemas
from parkwatch.sources.sinks import CSV_READ


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` in the declared ``schema``: columns taken by name and converted with
    ``try_cast`` (a value that cannot be read as its type becomes NULL, not an error; a
    missing column is NULL). On conforming files the casts are no-ops and column pruning
    still reaches the scan."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table in its declared schema (see ``conform``)."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), schemas.TABLES[name])


def read_parking_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored parking history (Parquet or CSV with header) in its declared schema.

    Nothing is inferred: CSV is parsed with the declared schema (unparseable values become
    NULL), Parquet columns are converted by name from the file's own types.
    """
    return _read_history(spark, path, fmt, schemas.PARKING_HISTORY)


def read_traffic_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored forecast history (Parquet or CSV with header) with its declared schema."""
    return _read_history(spark, path, fmt, schemas.TRAFFIC_HISTORY)


def _read_history(spark, path, fmt, schema) -> DataFrame:
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ).csv(path)
    return conform(spark.read.parquet(path), schema)
