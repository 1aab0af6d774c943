"""Readers for the four tables: delivery sheets, payout rules, hubs, payroll payments.

Each reader declares the schema instead of inferring it, so the scan prunes
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpay.schema import HUBS_SCHEMA, PAYMENTS_SCHEMA, RAW_SHEET_SCHEMA, RULES_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw delivery sheets as stored: ids and dates typed, activity cells as text."""
    return spark.read.schema(RAW_SHEET_SCHEMA).parquet(table_path(base_dir, "delivery_sheets"))


def read_rules_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payout rule sheet as stored, with ``rule_id`` giving the sheet order."""
    return spark.read.schema(RULES_SCHEMA).parquet(table_path(base_dir, "payout_rules"))


def read_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub list: hub code, name, official zone, city and opening date."""
    return spark.read.schema(HUBS_SCHEMA).parquet(table_path(base_dir, "hubs"))


def read_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment lines reported by the payroll system."""
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(table_path(base_dir, "payroll_payments"))
