"""The standard inputs of a job, built lazily from a folder of tables.

Every property returns a lazy DataFrame; nothing runs until the job's action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpay.functions.cells import text_value
from fleetpay.operators.ledger import ledger_with_inputs
from fleetpay.operators.sheets import current_sheets, distinct_sheets, sheet_versions
from fleetpay.sources.tables import read_hubs, read_payments, read_rules_table, read_sheets


class Inputs:
    """Tables under ``base_dir`` and the typed views derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def raw_sheets(self) -> DataFrame:
        return read_sheets(self.spark, self.base_dir)

    @cached_property
    def rules(self) -> DataFrame:
        return read_rules_table(self.spark, self.base_dir)

    @cached_property
    def hubs(self) -> DataFrame:
        return read_hubs(self.spark, self.base_dir)

    @cached_property
    def payments(self) -> DataFrame:
        return read_payments(self.spark, self.base_dir)

    @cached_property
    def distinct_sheets(self) -> DataFrame:
        """Typed sheets, one per sheet_id."""
        return distinct_sheets(self.raw_sheets)

    @cached_property
    def versions(self) -> DataFrame:
        """Typed distinct sheets with ``is_current`` and ``versions``."""
        return sheet_versions(self.raw_sheets)

    @cached_property
    def current(self) -> DataFrame:
        """One typed sheet per (partner_id, period)."""
        return current_sheets(self.raw_sheets)

    @cached_property
    def zones(self) -> DataFrame:
        """Typed zone texts straight from the raw scan, for the zone-rate lookup."""
        return self.raw_sheets.select(text_value("zone").alias("zone"))

    @cached_property
    def ledger_all(self) -> DataFrame:
        """Ledger of every distinct sheet, typed inputs kept beside the pay columns."""
        return ledger_with_inputs(self.versions, self.rules, zones=self.zones)

    @cached_property
    def current_ledger(self) -> DataFrame:
        """Ledger rows of current sheets only, typed inputs kept."""
        return self.ledger_all.where(F.col("is_current"))

    def with_official_zone(self, df: DataFrame, keep_unlisted: bool = False) -> DataFrame:
        """Add ``official_zone`` from the hub list by hub code."""
        hubs = self.hubs.select("hub_code", F.col("zone").alias("official_zone"), "hub_name")
        return df.join(hubs, "hub_code", "left" if keep_unlisted else "inner")
