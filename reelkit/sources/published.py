"""Tables that readers see only when complete and checked.

A new version is written beside the old one and read back for its checks. One
small file then names it as the current version. Readers follow that file, so
they see the old table or the new one, and a failed check leaves the old one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkit.sources.files import exists

POINTER = "CURRENT"


def publish(df: DataFrame, folder: str, check: Callable[[DataFrame], None]) -> DataFrame:
    """Write ``df`` as a new version of the table at ``folder`` and make it current if ``check`` raises nothing."""
    spark, folder, version = df.sparkSession, folder.rstrip("/"), uuid.uuid4().hex
    path = f"{folder}/{version}"
    df.write.parquet(path)
    written = spark.read.parquet(path)
    check(written)
    # The name is complete before it is moved over the old one, which is a single step.
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    aside, pointer = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}") for name in (f"{POINTER}.{version}", POINTER))
    out = aside.getFileSystem(conf).create(aside)
    out.write(bytearray(version.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.toUri(), conf).rename(aside, pointer, options)
    return written


def current(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current version of the table at ``folder``, None before the first."""
    folder = folder.rstrip("/")
    if not exists(spark, f"{folder}/{POINTER}"):
        return None
    return spark.read.parquet(f"{folder}/{spark.read.text(f'{folder}/{POINTER}').first().value}")
