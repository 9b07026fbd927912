"""Loading the marketplace tables and binding jobs to them.

``Tables`` hands out one DataFrame per table, read lazily from ``<path>/<name>.parquet``
with the declared schema (so that types are stable and no inference pass runs) or taken
from DataFrames supplied by the caller.  Jobs decorated with ``table_query`` accept
either a ``Tables`` object or a ``(spark, path)`` pair as their first arguments.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mealgrid.sources.schemas import DDL, KEPT, SUPPLIED

DECLARED = DDL | SUPPLIED


class Tables:
    """Lazy access to the marketplace tables of one folder, or to given frames.

    Tables that only jobs write are empty unless given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: dict[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._read: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Tables":
        return cls(spark, path=path)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in KEPT:
                self._frames[name] = self.spark.createDataFrame([], KEPT[name])
            elif self.path is None:
                if name in DECLARED:
                    self._frames[name] = self.spark.createDataFrame([], DECLARED[name])
                else:
                    raise KeyError(name)
            else:
                reader = self.spark.read
                if name in DECLARED:
                    reader = reader.schema(DECLARED[name])
                self._frames[name] = self._read[name] = reader.parquet(f"{self.path}/{name}.parquet")
        return self._frames[name]

    def rows_read(self, name: str) -> int | None:
        """Rows of the file that a table is read from, also where the table was narrowed since;
        None for a frame that was given.  Parquet files keep this count, so no rows are read."""
        if name not in self._rows:
            self.table(name)
            if name not in self._read:
                return None
            self._rows[name] = self._read[name].count()
        return self._rows[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced."""
        copy = Tables(self.spark, self.path, dict(self._frames))
        copy._frames.update(frames)
        copy._read, copy._rows = self._read, self._rows
        return copy


def table_query(fn: Callable[..., Any]) -> Callable[..., Any]:
    """Let a job taking ``Tables`` also be called as ``fn(spark, path, ...)``."""

    @functools.wraps(fn)
    def wrapper(first: Any, *args: Any, **kwargs: Any) -> Any:
        if isinstance(first, SparkSession):
            if not args:
                raise TypeError(f"{fn.__name__}(spark, path, ...) needs a path")
            return fn(Tables.read(first, args[0]), *args[1:], **kwargs)
        return fn(first, *args, **kwargs)

    return wrapper
