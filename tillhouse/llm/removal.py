"""Remove documents by key without shuffling the text of the whole corpus."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import fits_broadcast

# Maximum number of 64-bit words in the Bloom filter, which caps its broadcast size at about 100 MB.
FILTER_WORDS = 2**22


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the key's word index in the Bloom filter and a mask of the three bits it sets in that word."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    )
    masks = (F.call_function("shiftleft", one, position) for position in bit_positions)
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


def anti_join_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``keys``. Scans ``docs`` up to twice.

    If ``keys`` is too large to broadcast, a Bloom filter is applied first. Definite non-matches are kept directly, and
    only possible matches are shuffled for the exact join. False positives increase with hundreds of millions of keys.
    """
    excluded_key = keys[keys.columns[0]]
    if fits_broadcast(keys):
        return docs.join(keys, key == excluded_key, "left_anti")
    word_index, mask = _bloom_word_and_mask(excluded_key)
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_index, mask = _bloom_word_and_mask(F.col("key"))
    keyed_docs = docs.select(F.struct("*").alias("row"), key.alias("key"))
    keyed_docs = keyed_docs.join(
        F.broadcast(bloom_filter), word_index == bloom_filter["word"], "left"
    )
    might_match = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    false_positives = keyed_docs.filter(might_match).join(
        keys, keyed_docs["key"] == excluded_key, "left_anti"
    )
    return keyed_docs.filter(~might_match).union(false_positives).select("row.*")
