"""Backfill missing values in staged order lines. Only the affected rows are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.operators.cleaning import BURLINGTON_POSTAL_CODE, RepairRule
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.plans.staging import StagingTable
from tallyhouse.reports.side_sheets import get_managers, returned_orders


def backfill(
    table: StagingTable, rule: RepairRule = BURLINGTON_POSTAL_CODE
) -> DataFrame:
    """Apply a repair rule to the existing rows and return the keys of the updated rows."""
    part, key = table.part(), table.layout().key()
    existing = part.stamped_rows(part.loads())
    last_load = part.last_load()
    table.correct(rule.apply(existing.filter(rule.needed(existing))), key)
    return table.snapshot(after=last_load).rows.select(key)


def fill_manager_and_returned(
    table: StagingTable, people: DataFrame, returns: DataFrame
) -> None:
    """Fill null ``persone`` and ``returned`` values from the People and Returns sheets.

    If a region has multiple managers, the first one listed is used. Non-null values are preserved.
    """
    first_managers = first_per_key(get_managers(people), ["region"], ["sheet_row"])
    by_region = first_managers.selectExpr("region", "person AS _manager")
    by_order = returned_orders(returns).selectExpr("order_id", "'Yes' AS _returned")

    part = table.part()
    lines = part.stamped_rows(part.loads()).filter(
        "persone IS NULL OR returned IS NULL"
    )
    joined = lookup(
        lookup(lines, by_region, ["region"]), by_order, ["order_id"], keys_from=lines
    )
    rows_to_update = joined.filter(
        "persone IS NULL AND _manager IS NOT NULL OR returned IS NULL AND _returned IS NOT NULL"
    )
    backfilled = rows_to_update.withColumns(
        {
            "persone": coalesce("persone", "_manager"),
            "returned": coalesce("returned", "_returned"),
        }
    )
    table.correct(backfilled.drop("_manager", "_returned"), table.layout().key())
