"""Tables by month that change version by version.

A version writes the months it changes to a folder of its own, then a list of the version that holds
each month. Readers follow the newest whole list. A job that dies in mid-write therefore changes
nothing that readers see, and its rerun writes the same version again. Months that no list names any
more take only room; a reader may still be using them, so they are left in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetpay.plans.writers import write_table
from fleetpay.sources.files import folder_names, path_exists

LIST_SCHEMA = "month string, version long"


class MonthlyTable:
    """A table partitioned by ``period`` under ``path``, with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def latest(self, before: int | None = None) -> int | None:
        """The newest whole version, or the newest one ``before`` another; None if there is none."""
        found = sorted((int(name.partition("=")[2]) for name in folder_names(self.spark, f"{self.path}/lists")), reverse=True)
        return next((v for v in found if (before is None or v < before) and self._is_whole(v)), None)

    def _is_whole(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path}/lists/version={version}/_SUCCESS")

    def _places(self, version: int | None) -> dict[str, int]:
        """The version that holds each month: one entry a month, however many rows there are."""
        if version is None:
            return {}
        return dict(self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/lists/version={version}").collect())

    def _rows(self, places: dict[str, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/rows/version={v}/{month}" for month, v in sorted(places.items())]
        stored = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*folders)
        return stored.select(self.schema.names)

    def read(self) -> DataFrame:
        """All rows of the newest version; no rows if nothing was written yet."""
        return self._rows(self._places(self.latest()))

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> None:
        """Write ``combine(stored, rows)`` in place of the months that ``rows`` has; other months stay as they are.

        ``version`` numbers a batch that may be replayed: one that was written whole isn't written again.
        """
        if version is not None and self._is_whole(version):
            return
        last = self.latest(before=version)
        if version is None:
            version = 0 if last is None else last + 1
        places = self._places(last)
        if places:
            months = {f"period={r.period or '__HIVE_DEFAULT_PARTITION__'}" for r in rows.select("period").distinct().collect()}
            rows = combine(self._rows({m: v for m, v in places.items() if m in months}), rows)
        folder = f"{self.path}/rows/version={version}"
        write_table(rows.select(self.schema.names), folder, ["period"], whole=True)
        places |= {name: version for name in folder_names(self.spark, folder)}
        listed = self.spark.createDataFrame(sorted(places.items()), LIST_SCHEMA)
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/version={version}")
