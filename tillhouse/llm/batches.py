"""Utilities for processing text inside a Spark task, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES, SLICE_ROWS = 2**21, 10_000
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Byte class lookup tables: 1 for ASCII alphanumerics and non-ASCII bytes, 2 for punctuation (if kept), 0 otherwise.
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_TOKEN_BYTES = bytes(
    2 if chr(byte) in punctuation else byte_class
    for byte, byte_class in enumerate(_WORD_BYTES)
)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, because each batch is held in memory several times."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as the Python tasks expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunk_by_size(
    sizes: np.ndarray, limit: int, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_rows: int = SLICE_ROWS) -> Iterator[slice]:
    """Yield row slices of at most ``SLICE_BYTES``. Texts are never split, so an oversized text gets its own slice."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES, max_rows)


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``kernel`` to a text column slice by slice, returning one value per row. Other columns stay in the JVM."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_text_slices(texts, max_rows)]
        )

    return F.arrow_udf(apply_kernel, result_type)(sanitize_text(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode half-open integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - sizes_to_offsets(stops - starts)[:-1])[range_idx],
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(values: pa.Array, row_idx: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_idx`` gives each value's row and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32), values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, flattened into one array.

    The tokens of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``. ``data`` holds the texts as UTF-8, each followed
    by a line feed. ``text_starts`` gives the texts' byte offsets in it, and ``starts`` and ``ends`` give the tokens'.
    """

    values: pa.Array
    bounds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array, with_punctuation: bool = False) -> TokenizedTexts:
    """Tokenize texts by splitting on non-alphanumeric ASCII characters, and lower-case A-Z.

    If ``with_punctuation`` is set, each run of ASCII punctuation is kept as a separate token.
    """
    class_table = _TOKEN_BYTES if with_punctuation else _WORD_BYTES
    data = b"\n".join(
        [*texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    )
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes != np.roll(byte_classes, 1))
    start_idx = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_idx]
    ends = boundaries[start_idx + 1]
    token_data = data.translate(
        None,
        bytes(byte for byte, byte_class in enumerate(class_table) if not byte_class),
    ).lower()
    values = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(token_data),
    )
    return TokenizedTexts(
        values,
        np.searchsorted(starts, text_starts),
        np.frombuffer(data, np.uint8),
        text_starts,
        starts,
        ends,
    )
