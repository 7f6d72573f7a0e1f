"""Released model tables and which of them is current, under one folder that jobs share.

``tables/<version>-<attempt>/`` holds the model tables of a release, and ``current/<version>`` names that folder. The latter
file is created once, after the tables are complete, so readers see a release whole or not at all, and of two
releases of one version only the first counts. Nothing is ever replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from agrospark.sources.csv_io import path_exists


def current_release(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """(version, folder of its model tables) of the newest release under ``folder``, if any."""
    if not path_exists(spark, f"{folder}/current"):
        return None
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/current")
    names = [s.getPath().getName() for s in root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)]
    for version in sorted((int(n) for n in names if n.isdigit()), reverse=True):
        named = spark.read.text(f"{folder}/current/{version}").first()
        if named:  # empty while it is being written
            return version, f"{folder}/tables/{named[0]}"
    return None


def publish(spark: SparkSession, folder: str, version: int, write: Callable[[str], object]) -> str:
    """Let ``write`` store the model tables of ``version`` in a new folder, then make them current; returns the folder."""
    name = f"{version}-{uuid.uuid4().hex}"
    write(f"{folder}/tables/{name}")
    pointer = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/current/{version}")
    stream = pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(pointer, False)
    stream.writeBytes(name)
    stream.close()
    return f"{folder}/tables/{name}"
