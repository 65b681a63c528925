"""Mix sources by temperature sampling: each weight is the source's token share raised to an exponent, then normalised.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. Bisection lowers the exponent
from 1 until the weights reach the target entropy or the smallest source reaches the epoch limit.

Weights are converted to token budgets. Each source is hashed into blocks, which are read in a new random order every
epoch. The last epoch is cut off when the budget is exhausted. The cutoff is computed from token counts alone, and
each row is compared with it using its own hashes, so the document text is never sorted or grouped.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize, scratch_folder

# The default target closes this fraction of the gap between the corpus entropy and that of uniform weights.
FLATTENING_FACTOR = 0.8
MAX_EPOCHS = 4.0
ADDED_COLUMNS = ("epoch", "block", "position")


class Mixture(NamedTuple):
    """Result of ``mix_sources``.

    ``sources`` has each source's ``documents``, ``tokens``, ``weight``, token ``budget`` and ``epochs``.
    """

    exponent: float
    sources: DataFrame
    rows: DataFrame


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as a cheap approximation of the token count."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies a monotonic predicate, assuming ``feasible`` does."""
    if predicate(target):
        return target
    for _ in range(60):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def solve_exponent(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    budget: int,
    entropy: float | None,
    max_epochs: float,
) -> float:
    """Solve for the sampling exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each.

    ``max_epochs`` takes precedence if it conflicts with the entropy target.
    """
    if budget > max_epochs * (sizes @ source_counts):
        raise ValueError(
            f"{sizes @ source_counts} tokens cannot fill a budget of {budget} in {max_epochs} epochs"
        )

    def weights_at(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def entropy_at(exponent: float) -> float:
        return -(weights_at(exponent) * np.log2(weights_at(exponent))) @ source_counts

    target = (
        entropy_at(1.0) + FLATTENING_FACTOR * (entropy_at(0.0) - entropy_at(1.0))
        if entropy is None
        else entropy
    )
    target_exponent = _bisect(lambda exponent: entropy_at(exponent) >= target, 0.0, 1.0)
    return _bisect(
        lambda exponent: (weights_at(exponent) * budget / sizes).max() <= max_epochs,
        1.0,
        target_exponent,
    )


def _allocate_budgets(
    source_totals: DataFrame,
    budget: int | None,
    entropy: float | None,
    max_epochs: float,
) -> tuple[float, DataFrame]:
    # Safe to collect for any number of sources: n tokens in total allow fewer than sqrt(2n) distinct sizes.
    histogram = (
        source_totals.filter("tokens > 0")
        .groupBy("tokens")
        .count()
        .orderBy("tokens")
        .toArrow()
    )
    sizes, source_counts = (column.to_numpy() for column in histogram.columns)
    budget = int(sizes @ source_counts) if budget is None else budget
    exponent = (
        solve_exponent(sizes, source_counts, budget, entropy, max_epochs)
        if len(sizes)
        else 1.0
    )
    weight = F.when(
        F.col("tokens") > 0,
        F.try_divide(F.pow("tokens", exponent), F.lit(sizes**exponent @ source_counts)),
    )
    return exponent, (
        source_totals.withColumn("weight", weight.otherwise(0.0))
        .withColumn("budget", F.round(F.col("weight") * budget).cast("bigint"))
        .withColumn("epochs", F.coalesce(F.try_divide("budget", "tokens"), F.lit(0.0)))
    )


def _assign_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source's columns and assign it a ``block``.

    A source with n rows gets sqrt(n) blocks, so both its block list and any single block fit in one task.
    """
    joined = lookup(
        df, sources, ["source"], spread_by="draw", how="inner", null_matches_null=True
    )
    return joined.withColumn("block", F.pmod("draw", F.ceil(F.sqrt("documents"))))


def _block_sort_key(epoch: Column | str, seed: int) -> Column:
    """Return a pseudorandom 53-bit key that orders the blocks within an epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", epoch, "block"), 11)


def _preceding_token_count(*order_by: str) -> Column:
    return F.sum("n_tokens").over(
        Window.partitionBy("source").orderBy(*order_by)
    ) - F.col("n_tokens")


def _with_last_epoch_cutoffs(
    token_counts: DataFrame, sources: DataFrame, seed: int, scratch_dir: str
) -> DataFrame:
    """Add each source's last-epoch cutoff: row hash ``stop_draw`` (exclusive) in the block with key ``stop_turn``."""
    assigned_rows = _assign_blocks(token_counts, sources).withColumn(
        "turn", _block_sort_key("last_epoch", seed)
    )
    blocks = assigned_rows.groupBy("source", "turn", "rest").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    blocks = blocks.withColumn(
        "rest", F.col("rest") - _preceding_token_count("turn")
    ).filter("0 <= rest AND rest < n_tokens")
    cutoffs = materialize(blocks.select("source", "turn", "rest"), scratch_dir)

    last_block = lookup(
        assigned_rows.drop("rest"),
        cutoffs,
        ["source", "turn"],
        spread_by="draw",
        how="inner",
        null_matches_null=True,
    )
    last_block = last_block.groupBy("source", "turn", "rest", "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    last_block = last_block.withColumn(
        "beyond", _preceding_token_count("draw") + F.col("n_tokens") / 2 > F.col("rest")
    )
    cutoffs = last_block.groupBy(
        F.col("source").alias("stopped"), F.col("turn").alias("stop_turn")
    )
    cutoffs = cutoffs.agg(
        F.min(F.when(F.col("beyond"), F.col("draw"))).alias("stop_draw")
    )
    return materialize(
        sources.join(cutoffs, F.expr("source <=> stopped")).drop("stopped")
    )


def mix_sources(
    docs: DataFrame,
    *,
    budget: int | None = None,
    entropy: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> Mixture:
    """Sample ``budget`` tokens (default: the corpus total), targeting source weights of at least ``entropy`` bits.

    No source is read more than ``max_epochs`` times; a budget that would need more raises ``ValueError``. ``tokens`` is
    each row's token count, by default the word count of ``text``. Source budgets are met to within half a document.

    ``rows`` has one row for each time a document is sampled, with all input columns, a zero-based ``epoch``, the
    ``block`` and the block's ``position`` from 0 to 1. Sorting by position interleaves the sources evenly. Input
    columns with any of these three names are replaced.

    A null source is treated as its own source. Null or negative token counts are treated as 0, so those rows use no
    budget, but a source with no tokens gets zero weight and no rows. Rows with the same source and id, including nulls,
    are sampled together. The result is deterministic for a given seed, regardless of partitioning.
    """
    tokens = word_count("text") if tokens is None else tokens
    keys = F.col(source_column).alias("source"), F.xxhash64(
        F.lit(seed), id_column
    ).alias("draw")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        token_counts = materialize(
            docs.select(
                *keys, F.greatest(tokens.cast("bigint"), F.lit(0)).alias("n_tokens")
            ),
            scratch_dir,
        )
        source_totals = token_counts.groupBy("source").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
        exponent, sources = _allocate_budgets(
            materialize(source_totals), budget, entropy, max_epochs
        )
        sampled_sources = sources.filter("budget > 0").selectExpr(
            "source",
            "documents",
            "epochs",
            "budget div tokens AS last_epoch",
            "budget % tokens AS rest",
        )
        sampled_sources = _with_last_epoch_cutoffs(
            token_counts, sampled_sources, seed, scratch_dir
        )

    sort_key = _block_sort_key("last_epoch", seed)
    before_cutoff = F.when(
        sort_key == F.col("stop_turn"), F.expr("stop_draw IS NULL OR draw < stop_draw")
    )
    in_last_epoch = (F.col("rest") > 0) & before_cutoff.otherwise(
        sort_key < F.col("stop_turn")
    )
    sampled_rows = (
        _assign_blocks(
            docs.select(F.struct(docs.drop(*ADDED_COLUMNS)["*"]).alias("row"), *keys),
            sampled_sources,
        )
        .withColumn("reads", F.col("last_epoch") + in_last_epoch.cast("bigint"))
        .filter("reads > 0")
        .withColumn("epoch", F.explode(F.expr("sequence(0L, reads - 1)")))
    )
    # Rescale the sort keys before the cutoff so that they span the partial last epoch.
    sort_key_scale = F.expr(
        f"IF(epoch < last_epoch, {2**53}, (stop_turn + 1) / (epochs - last_epoch))"
    )
    position = F.least(
        (F.col("epoch") + _block_sort_key("epoch", seed) / sort_key_scale)
        / F.col("epochs"),
        F.lit(1.0),
    )
    return Mixture(
        exponent,
        sources,
        sampled_rows.select("row.*", "epoch", "block", position.alias("position")),
    )
