"""Read the project's Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrospark.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; the declared schema keeps column types stable across files.

    Column pruning and filters applied later reach the Parquet scan, so a job
    reading two columns of a wide table reads only those two.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def files_state(table: DataFrame) -> tuple[int, int | None]:
    """Number and a hash of the names, times and lengths of a table's files; it changes when a file is replaced."""
    files = table.select("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").distinct()
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())
