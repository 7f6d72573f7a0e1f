"""CSV folders with a header and a fixed column order, read back with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrospark.session import created_here


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def csv_sink(df: DataFrame, path: str, columns: Sequence[str], replace: bool = False,
             date_format: str = "yyyy-MM-dd") -> str:
    """Write ``columns`` in that order as a CSV folder with one header line; null is an empty field.

    ``replace`` overwrites an existing folder only when it lies in a run folder
    created by this process; any other existing folder is an error.
    """
    mode = "errorifexists"
    if replace:
        if not created_here(path):
            raise ValueError(f"refusing to replace a folder this run did not create: {path}")
        mode = "overwrite"
    (df.select(*columns).write.mode(mode)
     .option("header", True).option("dateFormat", date_format)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))
    return path


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, required: bool = True,
             date_format: str = "yyyy-MM-dd") -> DataFrame | None:
    """Read a CSV folder with header using ``schema``.

    Date fields are read as text and converted with ``try_to_date``, so an
    unparseable date is null rather than an error. A missing required input
    raises; a missing optional one returns None.
    """
    if not path_exists(spark, path):
        if required:
            raise FileNotFoundError(f"required input missing: {path}")
        return None
    dates = [f.name for f in schema.fields if isinstance(f.dataType, T.DateType)]
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType(), True) if f.name in dates else f for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("header", True).option("mode", "PERMISSIVE")
           .csv(path))
    return raw.withColumns({d: F.try_to_date(F.col(d), date_format) for d in dates})


def scan_sources(spark: SparkSession, sources: Mapping[str, tuple[str, T.StructType, bool]]
                 ) -> dict[str, DataFrame]:
    """Read several CSV inputs ``name -> (path, schema, required)``; skipped optional ones are absent."""
    out = {}
    for name, (path, schema, required) in sources.items():
        df = csv_scan(spark, path, schema, required)
        if df is not None:
            out[name] = df
    return out
