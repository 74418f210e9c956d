"""Cleaning rules for exported tables.

Rules run in a fixed order and each applies only if the table has the column it
names, so the same cleaner works on every table of a folder:

1. drop rows equal in every column to another row;
2. fill a missing Company from a pool of placeholder names, chosen by a keyed
   hash of the customer id (reproducible on every run and partitioning);
3. fill missing Email and Country with 'Unknown';
4. title-case FirstName and LastName (first letter of each space-separated word
   upper-cased, the rest lower-cased);
5. sort by LastName, NULL first.

De-duplication runs before title-casing, so rows that differ only in case both
survive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.hashing import keyed_index, pick_from_pool
from cadenza.functions.text import title_case

# Placeholder company names used to fill missing companies, in their published order.
PLACEHOLDER_COMPANIES = (
    "Acme Corp",
    "Globex",
    "Initech",
    "Umbrella Corp",
    "Hooli",
    "Dunder Mifflin",
    "Stark Industries",
    "Wayne Enterprises",
)

UNKNOWN = "Unknown"


def fill_from_pool(df: DataFrame, column: str, key: str, pool: Sequence[str], seed: int = 42) -> DataFrame:
    """A NULL `column` becomes pool[h(seed, key) mod len(pool)]; other values stay."""
    pick = pick_from_pool(list(pool), keyed_index(key, len(pool), seed))
    return df.withColumn(column, F.coalesce(F.col(column), pick))


def apply_if_present(df: DataFrame, cols: Sequence[str], rule: Callable[[Column], Column]) -> DataFrame:
    """Apply `rule(column)` to each named column the table has; ignore the others."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: rule(F.col(c)) for c in present}) if present else df


def cleaning_rules(key: str, pool: Sequence[str], seed: int) -> list[tuple[tuple[str, ...], Callable[[Column], Column]]]:
    """(columns, rule) in the order in which the rules apply."""
    placeholder = pick_from_pool(list(pool), keyed_index(key, len(pool), seed))
    return [
        (("Company",), lambda c: F.coalesce(c, placeholder)),
        (("Email", "Country"), lambda c: F.coalesce(c, F.lit(UNKNOWN))),
        (("FirstName", "LastName"), title_case),
    ]


def clean_table(
    df: DataFrame, pool: Sequence[str] = PLACEHOLDER_COMPANIES, seed: int = 42, key: str | None = None
) -> DataFrame:
    """Apply the cleaning rules that the table's columns allow, in order.

    The pool pick is keyed by CustomerId when present, else by `key`, else by
    the table's first column.
    """
    keys = [c for c in ("CustomerId", key, *df.columns[:1]) if c in df.columns]
    cleaned = df.distinct()
    for cols, rule in cleaning_rules(keys[0], pool, seed):
        cleaned = apply_if_present(cleaned, cols, rule)
    return cleaned.orderBy(F.asc_nulls_first("LastName")) if "LastName" in df.columns else cleaned
