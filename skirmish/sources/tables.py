"""Typed access to the statistics tables.

``Tables`` is the bundle every operator takes: it reads each table lazily
from ``<location>/<name>.parquet`` or ``<location>/<name>`` (the newest
complete version when the folder holds versions published by a job), checks the
stored columns against the declared schema and fails on a missing or mistyped
column instead of casting. Frames can be supplied directly, which is how
tests and derived inputs are passed in.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skirmish.sources import schemas
from skirmish.sources.store import versions


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


class Tables:
    """Lazy, schema-checked bundle of the statistics tables at one location."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._supplied = set(self._frames)

    def with_frames(self, **frames: DataFrame) -> Tables:
        """A copy of this bundle with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        out = Tables(self.spark, self.location, merged)
        out._supplied = self._supplied | set(frames)
        return out

    def path(self, name: str) -> str:
        if self.location is None:
            raise KeyError(f"table {name} was not supplied and the bundle has no location")
        return f"{self.location}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        declared = schemas.ALL.get(name)
        if self.location is None:
            raise KeyError(f"table {name} was not supplied and the bundle has no location")
        published = versions(self.spark, self.location, name)
        last_error: Exception | None = None
        candidates = [f"{self.location}/{name}.parquet", f"{self.location}/{name}"]
        if published:
            # A table published by a job: read its newest complete version.
            candidates = [f"{self.location}/{name}/v={published[-1]}"]
        for path in candidates:
            try:
                df = self.spark.read.parquet(path)
                break
            except AnalysisException as err:
                last_error = err
        else:
            raise KeyError(f"table {name} not found under {self.location}") from last_error
        if declared is None:
            return df
        check_schema(name, df.schema, declared)
        return df.select(*[f.name for f in declared.fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.read(name)
        return self._frames[name]

    def published(self, name: str, *sources: str) -> DataFrame | None:
        """A stored result, or None when there is none or when tables it was made from have been replaced."""
        if name not in self._supplied and (self._supplied & set(sources) or self.location is None or not self.has(name)):
            return None
        return self[name]

    def has(self, name: str) -> bool:
        if name in self._frames:
            return True
        try:
            self[name]
        except KeyError:
            return False
        return True


def on_tables(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator be called as ``fn(tables, ...)`` or ``fn(spark, location, ...)``."""

    @functools.wraps(fn)
    def wrapper(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            if not args:
                raise TypeError(f"{fn.__name__}(spark, location, ...) needs a location")
            location, *rest = args
            return fn(Tables(source, location), *rest, **kwargs)
        return fn(source, *args, **kwargs)

    return wrapper
