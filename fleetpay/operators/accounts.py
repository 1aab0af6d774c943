"""Partner accounts: what is owed month by month, the next payroll run, and debts carried forward.

A partner has one row a month, a few dozen in all. Rows are dealt by partner once and every window
runs inside that layout, so no hub, zone or month is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.operators.checks import distinct_payments
from fleetpay.schema import LEDGER_COMPONENT_COLUMNS, MONEY, MONEY_SUM


def _months() -> WindowSpec:
    return Window.partitionBy("partner_id").orderBy("period")


def _so_far() -> WindowSpec:
    return _months().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def settle_accounts(current_ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Per partner and month: pay due, payments made, the balance, and the balance carried forward.

    ``due`` is NULL for a sheet that can't be paid and 0 without a sheet; ``paid`` is NULL if an amount is
    missing and 0 without payments. A month with either NULL has no balance yet: it counts in
    ``open_months`` from then on and adds nothing to ``carried``. ``sheet_id`` and ``lines`` tell whether the month
    has a sheet and how many payment lines.
    """
    sheets = current_ledger.select(
        "partner_id", "period", "sheet_id", F.col("total_payout").alias("due"), F.lit(None).cast("decimal(18,2)").alias("amount")
    )
    lines = distinct_payments(payments).select(
        "partner_id", "period", F.lit(None).cast("bigint").alias("sheet_id"), F.lit(None).cast(MONEY).alias("due"), "amount"
    )
    rows = sheets.withColumn("is_line", F.lit(False)).unionByName(lines.withColumn("is_line", F.lit(True)))
    n_lines, unknown = F.count_if("is_line"), F.count_if(F.col("is_line") & F.col("amount").isNull())
    month = rows.repartition("partner_id").groupBy("partner_id", "period").agg(
        F.max("sheet_id").alias("sheet_id"),
        n_lines.alias("lines"),
        F.when(F.count("sheet_id") == 0, 0).otherwise(F.sum("due")).cast(MONEY).alias("due"),
        F.when(unknown == 0, F.coalesce(F.sum("amount"), F.lit(0))).cast(MONEY_SUM).alias("paid"),
    )
    balanced = month.withColumn("balance", (F.col("due") - F.col("paid")).cast(MONEY_SUM))
    return balanced.withColumns(
        {
            "carried": F.coalesce(F.sum("balance").over(_so_far()), F.lit(0)).cast(MONEY_SUM),
            "open_months": F.count_if(F.col("balance").isNull()).over(_so_far()),
        }
    )


def payment_lines(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """The payment lines that bring every settled month to zero; open months get none (see ``held_months``).

    New ids lie above all known ones. They are unique but not consecutive, and a second evaluation may
    number the lines anew: store the result before use.
    """
    last_id = payments.agg(F.coalesce(F.max("payment_id"), F.lit(0))).scalar()
    kind = F.when(F.col("lines") == 0, "regular").when(F.col("balance") > 0, "arrears").otherwise("reversal")
    return accounts.where("balance <> 0").select(
        (last_id + 1 + F.monotonically_increasing_id()).alias("payment_id"),
        "partner_id",
        "period",
        "sheet_id",
        kind.alias("kind"),
        F.col("balance").cast(MONEY).alias("amount"),
        F.lit("INR").alias("currency"),
    )


def held_months(accounts: DataFrame) -> DataFrame:
    """Months that can't be settled: the sheet can't be paid, or a payment has no amount."""
    return accounts.where(F.col("balance").isNull()).select(
        "partner_id",
        "period",
        "sheet_id",
        F.when(F.col("due").isNull(), "sheet in error").otherwise("payment without amount").alias("reason"),
    )


def recover_debts(current_ledger: DataFrame) -> DataFrame:
    """What partners are paid when months that end in net deduction are paid off by later ones.

    With every month the debt grows by a negative total and shrinks by a positive one, but never below
    zero. That is the distance of the running total from its highest point so far, zero included.
    """
    paid = current_ledger.where("status <> 'error'").select("partner_id", "period", "total_payout")
    running = paid.repartition("partner_id").withColumn("_total", F.sum("total_payout").over(_so_far()))
    owed = running.withColumn("outstanding", F.greatest(F.max("_total").over(_so_far()), F.lit(0)) - F.col("_total"))
    before = F.coalesce(F.lag("outstanding").over(_months()), F.lit(0))
    debts = owed.withColumn("brought_forward", before.cast(MONEY_SUM))
    total, debt = F.col("total_payout"), F.col("brought_forward")
    return debts.select(
        "partner_id",
        "period",
        "total_payout",
        "brought_forward",
        F.greatest(F.least(debt, total), F.lit(0)).cast(MONEY_SUM).alias("recovered"),
        F.greatest(total - debt, F.lit(0)).cast(MONEY_SUM).alias("payable"),
        F.col("outstanding").cast(MONEY_SUM).alias("outstanding"),
    )


def _amounts() -> Column:
    return F.array(*LEDGER_COMPONENT_COLUMNS)


def explain_pay_change(current_ledger: DataFrame) -> DataFrame:
    """The pay components that differ from the previous calendar month, largest change first.

    Months without a predecessor, and months where either sheet can't be paid, have no rows.
    """
    paid = current_ledger.where("status <> 'error'").select("partner_id", "period", _amounts().alias("_now"))
    pairs = paid.withColumns({"_month": F.lag("period").over(_months()), "_before": F.lag("_now").over(_months())})
    pairs = pairs.where(F.col("_month") == F.add_months("period", -1))
    items = F.array(
        *[
            F.struct(
                (-F.abs(F.col("_now")[i] - F.col("_before")[i])).alias("size"),
                F.lit(i).alias("place"),
                F.lit(name).alias("component"),
                F.col("_before")[i].alias("previous_amount"),
                F.col("_now")[i].alias("amount"),
            )
            for i, name in enumerate(LEDGER_COMPONENT_COLUMNS)
        ]
    )
    changed = F.array_sort(F.filter(items, lambda item: item["size"] < 0))
    rows = pairs.select("partner_id", "period", F.posexplode(changed).alias("_place", "_item"))
    return rows.select(
        "partner_id",
        "period",
        "_item.component",
        (F.col("_place") + 1).alias("position"),
        "_item.previous_amount",
        "_item.amount",
        (F.col("_item.amount") - F.col("_item.previous_amount")).cast(T.DecimalType(19, 2)).alias("change"),
    )


def explain_cost_change(current_ledger: DataFrame) -> DataFrame:
    """Why a hub's payout cost differs from the month before: ten effects that sum to the change.

    ``added`` and ``dropped`` are the pay of partners who joined or left the hub; the other eight are the pay
    components of those who stayed. Months of a hub without a month before have no rows.
    """
    paid = current_ledger.where("status <> 'error'").select("hub_code", "partner_id", "period", "total_payout", _amounts().alias("now"))
    # Each row counts in its own month and, with the sign turned, in the next. Both come from one pass over the ledger.
    columns = ["total_payout", "now", "old_total", "old"]
    both = """inline(array(
        struct(period, total_payout, now, CAST(NULL AS DECIMAL(18,2)) AS old_total, CAST(NULL AS ARRAY<DECIMAL(18,2)>) AS old),
        struct(add_months(period, 1) AS period, NULL AS total_payout, NULL AS now, total_payout AS old_total, now AS old)))"""
    pairs = paid.selectExpr("hub_code", "partner_id", both).groupBy("hub_code", "period", "partner_id").agg(
        *[F.max(c).alias(c) for c in columns]
    )
    joined, left = F.col("old").isNull(), F.col("now").isNull()
    stayed = ~joined & ~left

    def effect(name: str, amount: Column, counts: Column) -> Column:
        total = F.coalesce(F.sum(F.when(counts, amount)), F.lit(0)).cast(MONEY_SUM)
        return F.struct(F.lit(name).alias("effect"), F.count_if(counts).alias("partners"), total.alias("amount"))

    changes = [(c, F.col("now")[i] - F.col("old")[i]) for i, c in enumerate(LEDGER_COMPONENT_COLUMNS)]
    effects = [effect("added", F.col("total_payout"), joined), effect("dropped", -F.col("old_total"), left)]
    effects += [effect(c, change, stayed & (change != 0)) for c, change in changes]
    hubs = pairs.groupBy("hub_code", "period").agg(
        F.array(*effects).alias("effects"), F.count("now").alias("rows"), F.count("old").alias("old_rows")
    )
    return hubs.where("rows > 0 AND old_rows > 0").select("hub_code", "period", F.inline("effects"))
