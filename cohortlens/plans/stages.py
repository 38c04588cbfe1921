"""Stored stages shared by jobs of one application.

The clean cohort is expensive (ten nearest-neighbour passes) and is the input
of every modelling job.  The cleaning job writes it once per application and
data folder; later jobs in the same application read the stored table, as a
data team's downstream jobs read the table the cleaning job produced.  Input
tables are treated as immutable snapshots for the life of an application.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_STORED: dict[tuple[str, str, str], DataFrame] = {}


def reuse(spark: SparkSession, name: str, data_dir: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build`` for this application and data folder, built on first use."""
    key = (spark.sparkContext.applicationId, name, data_dir.rstrip("/"))
    if key not in _STORED:
        _STORED[key] = build()
    return _STORED[key]
