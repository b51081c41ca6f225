"""Repair rules for sales that were rejected only because of formatting errors."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace, struct

from salesmart.columns import PROVENANCE_COLUMNS, SALE_COLUMNS, SALE_KEY
from salesmart.operators.cleaning import (
    clean_sales,
    is_valid,
    cast_bronze_rows,
    get_valid_rows,
)
from salesmart.operators.joins import lookup_join
from salesmart.sources.storage import materialize


class RepairRule(NamedTuple):
    """A regex replacement applied to one bronze string column."""

    column: str
    pattern: str
    replacement: str


# Unambiguous spreadsheet and manual-entry formats. Slash-separated dates are read as day first.
DEFAULT_REPAIR_RULES = (
    RepairRule("product_id", r"\ASKU-", ""),
    RepairRule("quantity", r" ?pcs\z", ""),
    RepairRule("amount", r"\AR?\$", ""),
    RepairRule("amount", r"\A\s*(\d+),(\d\d?)\s*\z", "$1.$2"),
    RepairRule("sale_date", r"[T ]\d\d:\d\d:\d\d\z", ""),
    RepairRule("sale_date", r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1"),
    RepairRule("status", r"[\t\xa0]", " "),
    RepairRule("status", r"(?i)canceled", "cancelled"),
)


def _apply_repair_rule(rows: DataFrame, mend: RepairRule) -> DataFrame:
    return rows.withColumn(mend.column, regexp_replace(*mend))


def find_recoverable_sales(
    bronze: DataFrame, rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES
) -> DataFrame:
    """Return the sales that repairing invalid rows would add to silver. No table is modified.

    Sales that the seller has already resent in a valid format are excluded.
    """
    raw = struct(*SALE_COLUMNS, *PROVENANCE_COLUMNS).alias("raw")
    rejected = cast_bronze_rows(bronze, raw).filter(~is_valid()).select("raw.*")
    repaired = materialize(clean_sales(reduce(_apply_repair_rule, rules, rejected)))
    # Repaired sales are far fewer than valid rows, so use them as the lookup side of the join.
    resent = lookup_join(
        get_valid_rows(bronze), repaired.select(*SALE_KEY), SALE_KEY, "left_semi"
    )
    return repaired.join(
        resent.select(*SALE_KEY).distinct(), list(SALE_KEY), "left_anti"
    )
