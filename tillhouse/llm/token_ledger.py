"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

Each batch of changes is written to a journal as signed entries: +1 document and its tokens for an insert, -1 and its
negated tokens for a delete, and both for an update. Totals are additive, so applying a batch's entries to the stored
totals gives the same result as a full recount. Only the changed texts are tokenized.

    journal/  id, tokenizer, source, lang, documents, tokens; a document's entries sum to its current count
    totals/   source, lang, tokenizer, documents, tokens
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tokenizers import Tokenizer
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.stored_table import Commit, StoredTable

KEY_COLUMNS = ["doc_id", "tokenizer"]
GROUP_COLUMNS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``tokenizer``, ``source``, ``lang`` and ``tokens`` for each row, ready to be committed."""
    version = F.lit(tokenizer.version).alias("tokenizer")
    tokens = tokenizer.count("text").alias("tokens")
    return docs.select("doc_id", version, "source", "lang", tokens)


def _sum_deltas(entries: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Sum the signed entries per group, dropping groups that net to zero."""
    sums = entries.groupBy(*group_columns).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.filter("documents <> 0 OR tokens <> 0")


def _sum_deltas_by_document(entries: DataFrame) -> DataFrame:
    return _sum_deltas(entries, ["doc_id", *GROUP_COLUMNS])


def _key_join_conditions(left: DataFrame, right: DataFrame) -> list[Column]:
    return [left[name].eqNullSafe(right[name]) for name in KEY_COLUMNS]


def _add_batch_to_ranges(
    ranges: Sequence[Sequence[int]], batch_id: int
) -> list[list[int]]:
    """Return the sorted inclusive ranges with ``batch_id`` added, merging consecutive ids into a single range."""
    merged = []
    for start, end in sorted([*map(tuple, ranges), (batch_id, batch_id)]):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


class TokenLedger:
    """A token ledger stored under ``path``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._journal = StoredTable(spark, f"{path}/journal")
        self._totals = StoredTable(spark, f"{path}/totals")

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        ``counts`` has the schema of ``count_tokens`` and upserts each document's count, source and language.
        ``deletes`` has ``doc_id`` and ``tokenizer``; unknown keys are ignored. Deletes apply first, so a document in
        both is kept. Duplicate counts for a document and tokenizer resolve to the highest count, then the greatest
        source and language in sort order. Null tokens count as 0; other nulls are treated as ordinary values.

        The entries and the batch id are committed atomically, so a batch can be retried after a failure at any point
        without data loss or double counting. The journal scan is limited to the batch's range of document ids.
        """
        journal = self._journal.current() if self._journal.exists() else None
        committed_ranges = journal.properties["batches"] if journal else []
        is_new = not any(start <= batch_id <= end for start, end in committed_ranges)
        if is_new:
            with scratch_folder(self.spark) as scratch:
                entries = self._entries(
                    materialize(self._changes(counts, deletes), scratch), journal
                )
                write = (
                    self._journal.append
                    if journal
                    else partial(self._journal.replace, key="doc_id")
                )
                write(entries, batches=_add_batch_to_ranges(committed_ranges, batch_id))
        self._roll_up()
        return is_new

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each source, language and tokenizer version that has documents."""
        return self._totals.read()

    def counts(self) -> DataFrame:
        """Return each document's current token count for each tokenizer version."""
        return _sum_deltas_by_document(self._journal.read()).select(
            *KEY_COLUMNS, "source", "lang", "tokens"
        )

    def compact(self) -> None:
        """Rewrite the journal with one entry for each current count, preserving the committed batch ids."""
        journal = self._journal.current()
        self._journal.replace(
            _sum_deltas_by_document(self._journal.read(journal)),
            journal.key,
            **journal.properties,
        )
        self._roll_up()

    @staticmethod
    def _changes(counts: DataFrame | None, deletes: DataFrame | None) -> DataFrame:
        """Return one row per affected key, with its ``new`` count or null for a delete."""
        if counts is None and deletes is None:
            raise ValueError("A batch needs counts or deletes, even if they are empty")
        new_type = "struct<tokens: bigint, source: string, lang: string>"
        upsert_value = F.struct(F.coalesce("tokens", F.lit(0)), "source", "lang")
        first, *rest = (
            df.select(*KEY_COLUMNS, new_value.cast(new_type).alias("new"))
            for df, new_value in ((counts, upsert_value), (deletes, F.lit(None)))
            if df is not None
        )
        return (
            (first.union(*rest) if rest else first)
            .groupBy(*KEY_COLUMNS)
            .agg(F.max("new").alias("new"))
        )

    def _entries(self, changes: DataFrame, journal: Commit | None) -> DataFrame:
        upserts = changes.filter("new IS NOT NULL").selectExpr(
            *KEY_COLUMNS, "new.*", "1L AS documents"
        )
        if journal is None:
            return upserts.select("doc_id", *GROUP_COLUMNS, "documents", "tokens")
        existing = self._journal.read_keys(changes, journal)
        affected = existing.join(
            changes, _key_join_conditions(existing, changes), "left_semi"
        )
        retractions = affected.withColumns(
            {"documents": -F.col("documents"), "tokens": -F.col("tokens")}
        )
        return _sum_deltas_by_document(upserts.unionByName(retractions))

    def _roll_up(self) -> None:
        """Apply pending batches to the totals, or rebuild the totals if the journal is new or was compacted."""
        journal = self._journal.current()
        load_no, change_no = (
            self._totals.current().properties["covers"]
            if self._totals.exists()
            else (None, 0)
        )
        if [load_no, change_no] == journal.version:
            return
        if load_no == journal.load_no:
            entries = (
                self._journal.changes_since(change_no, journal)[1]
                .drop("doc_id")
                .unionByName(self.totals())
            )
        else:
            entries = self._journal.read(journal)
        self._totals.replace(
            _sum_deltas(entries, GROUP_COLUMNS), covers=journal.version
        )
