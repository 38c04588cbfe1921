"""Session helpers: a tuned local session and shipping the library to Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import cohortlens

_SHIPPED = "cohortlens.shipped"


def ship_library(spark: SparkSession) -> None:
    """Make ``cohortlens`` importable in Python workers (Arrow UDFs) when it is not installed there.

    The package is zipped once per application and added with ``addPyFile``,
    which copies it to every executor.
    """
    if spark.conf.get(_SHIPPED, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(cohortlens.__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="cohortlens-lib-"), "cohortlens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED, "true")


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local session with the settings the library's jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )
    ship_library(spark)
    return spark
