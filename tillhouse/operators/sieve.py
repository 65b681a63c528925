"""Bloom filter that separates out the rows that may match a set of keys, so only those need a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter is capped at 16 MB regardless of key count. Its false positive rate climbs past about 20 million keys.
BLOCKS, WORDS_PER_BLOCK = 2**17, 16

# Number of low-order hash bits that the filter uses.
HASH_BITS = 39


def _place(key_hash: Column) -> tuple[Column, Column, Column]:
    """Map a hash to its block index, its word index within that block, and a mask of the three bits it sets."""

    def extract_bits(offset: int, base: int) -> Column:
        return F.shiftright(key_hash, offset).bitwiseAND(base - 1).cast("int")

    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), extract_bits(offset, 64))
        for offset in (21, 27, 33)
    )
    return (
        extract_bits(0, BLOCKS),
        extract_bits(17, WORDS_PER_BLOCK),
        reduce(lambda acc, x: acc.bitwiseOR(x), masks),
    )


def truncate_hash(key_hash: Column) -> Column:
    """Zero the hash bits that the filter ignores, so they compress away in a shuffle. Filter results are unchanged."""
    return key_hash.bitwiseAND(2**HASH_BITS - 1)


def build_bloom_filter(keys_df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a bounded-size Bloom filter from each row's 64-bit hash, for use with ``split_by_bloom_filter``."""
    block_index, word_index, mask = _place(F.col("_hash"))
    words = (
        F.bit_or(F.when(word_index == i, mask).otherwise(0))
        for i in range(WORDS_PER_BLOCK)
    )
    partitioned = (
        keys_df.select(key_hash.alias("_hash"))
        .withColumn("_block", block_index)
        .repartition("_block")
    )
    return partitioned.groupBy("_block").agg(F.array(*words).alias("_words"))


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches. The latter may include false positives."""
    block_index, word_index, mask = _place(key_hash)
    filter_block = bloom_filter["_block"]
    words = bloom_filter["_words"]
    joined = df.join(F.broadcast(bloom_filter), block_index == filter_block, "left")
    might_match = F.get(words, word_index).bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(~might_match).drop(filter_block, words), joined.filter(
        might_match
    ).drop(filter_block, words)
