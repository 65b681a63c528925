"""Upsert the order and customer change feeds, keeping the latest version of each row."""

from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.outliers import Fences
from tillhouse.plans import cleaning
from tillhouse.plans.star import Star, build_dim_customers
from tillhouse.schemas import CHANGE_KIND, UPDATE_NO, UPDATED_AT
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.stored_table import IS_NEW, StoredTable

# Default version metadata for rows that have never been updated.
_VERSION_DEFAULTS = {
    UPDATED_AT: "CAST(NULL AS timestamp_ntz)",
    UPDATE_NO: "CAST(NULL AS bigint)",
    CHANGE_KIND: "'kept'",
}

# Metadata columns that each upserted row has in addition to its business columns.
VERSION_COLUMNS = (*_VERSION_DEFAULTS, IS_NEW)


def _with_version_columns(df: DataFrame) -> DataFrame:
    exprs = {name: name if name in df.columns else "NULL" for name in _VERSION_DEFAULTS}
    return df.withColumns(
        {
            name: F.expr(f"coalesce({exprs[name]}, {default})")
            for name, default in _VERSION_DEFAULTS.items()
        }
    )


def read_with_change_kind(table: StoredTable) -> DataFrame:
    """Read the table with each row marked as ``inserted``, ``updated`` or ``kept`` since the initial load."""
    return _with_version_columns(table.read()).drop(UPDATED_AT, UPDATE_NO)


def upsert_latest(
    table: StoredTable, updates: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert the latest update for each key, unless the table already has that version or a newer one.

    Versions are ordered by ``updated_at``, then ``update_no``, and any update supersedes an initial-load row. Null keys
    are ignored. ``transform`` converts the selected updates to table rows and must preserve ``VERSION_COLUMNS``.
    """
    commit = table.current()
    key = commit.key
    with scratch_folder(table.spark) as scratch:
        latest = dedup_keep_first(
            updates.filter(F.isnotnull(key)),
            [key],
            [F.desc(UPDATED_AT), F.desc(UPDATE_NO)],
        )
        latest = materialize(latest, scratch)
        stored = _with_version_columns(table.read_keys(latest, commit))
        stored = stored.selectExpr(
            key, f"({UPDATED_AT}, {UPDATE_NO}) AS _version", f"{CHANGE_KIND} AS _kind"
        )
        updates_to_apply = (
            latest.join(stored.distinct().hint("merge"), key, "left")
            .filter(f"_kind IS NULL OR ({UPDATED_AT}, {UPDATE_NO}) > _version")
            .withColumn(
                CHANGE_KIND,
                F.expr("IF(_kind IN ('kept', 'updated'), 'updated', 'inserted')"),
            )
            .withColumn(IS_NEW, F.isnull("_kind"))
            .drop("_version", "_kind")
        )
        table.upsert(transform(updates_to_apply))


def store_clean_orders(star: Star, table: StoredTable) -> None:
    """Initialize the table that ``upsert_orders`` maintains."""
    table.replace(star.clean_orders, key="order_id", fences=star.fences)


def upsert_orders(table: StoredTable, updates: DataFrame) -> None:
    """Upsert updates into the clean orders table, flagging outliers with the fences from its initial load."""
    fences = Fences(*table.current().properties["fences"])
    upsert_latest(
        table,
        updates,
        lambda orders: cleaning.flag_outliers(cleaning.tidy_orders(orders), fences),
    )


def store_dim_customers(star: Star, table: StoredTable) -> None:
    """Initialize the table that ``upsert_customers`` maintains, for use when no full refresh has created it."""
    table.replace(
        star.dim_customers,
        key="customer_id",
        run_date=star.run_date.isoformat(),
        median_age=star.median_age,
    )


def upsert_customers(table: StoredTable, updates: DataFrame) -> None:
    """Upsert updates into the customer dimension, reusing the median age and run date from its initial load."""
    properties = table.current().properties

    def build_dim_rows(customers: DataFrame) -> DataFrame:
        clean = cleaning.fill_ages(
            cleaning.normalize_customers(customers), properties["median_age"]
        )
        return build_dim_customers(
            clean, date.fromisoformat(properties["run_date"]), keep=VERSION_COLUMNS
        )

    upsert_latest(table, updates, build_dim_rows)


def split_into_batches(
    df: DataFrame, sequence_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into at most ``num_batches`` roughly equal, consecutive ranges of a non-null sequence column."""
    if num_batches < 2:
        return [df]
    (quantiles,) = df.agg(
        F.percentile_approx(
            sequence_col, [i / num_batches for i in range(1, num_batches)], 100
        )
    ).first()
    bounds = [-(2**63), *sorted({quantile + 1 for quantile in quantiles or []}), 2**63]
    return [
        df.filter(F.col(sequence_col).between(low, high - 1))
        for low, high in pairwise(bounds)
        if low < high
    ]
