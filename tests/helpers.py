"""Building small typed tables from dicts; missing columns are NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skirmish.sources import schemas
from skirmish.sources.tables import Tables

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.ALL[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    frames = {name: frame(spark, name, rows.get(name, [])) for name in schemas.CORE}
    for name, value in rows.items():
        if name not in frames:
            frames[name] = frame(spark, name, value)
    return Tables(spark, None, frames)
