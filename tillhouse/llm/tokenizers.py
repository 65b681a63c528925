"""Count tokens with a published byte-level BPE vocabulary."""

import base64
import hashlib
import os
from collections import Counter
from pathlib import PurePosixPath

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession

from tillhouse.llm.batches import map_texts
from tillhouse.sources.files import Files

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Splits text into pieces before the byte-level BPE merges are applied.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows on a run of a million spaces, so long texts are pre-tokenized outside tiktoken.
_LONG_TEXT_THRESHOLD = 200_000


class _LazyTokenCounter:
    """A token counter that builds its encoders on first use, so only the raw vocabulary is serialized to tasks."""

    def __init__(self, vocabulary: bytes, pieces: str):
        self.vocabulary = vocabulary
        self.pieces = pieces
        self.encoders = {}

    def _encode(self, text: str, pattern: str) -> list[int]:
        if pattern not in self.encoders:
            lines = map(bytes.split, filter(None, self.vocabulary.splitlines()))
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            self.encoders[pattern] = tiktoken.Encoding(
                "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self.encoders[pattern].encode_ordinary(text)

    def _count(self, text: str) -> int:
        if len(text) < _LONG_TEXT_THRESHOLD:
            return len(self._encode(text, self.pieces))
        piece_counts = Counter(match[0] for match in regex.finditer(self.pieces, text))
        return sum(
            count * len(self._encode(piece, "(?s).+"))
            for piece, count in piece_counts.items()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count, texts.to_numpy(zero_copy_only=False)), pa.int64()
        )


class Tokenizer:
    """A tokenizer loaded from a ``.tiktoken`` rank file. Executors do not need access to the file.

    A bare file name is resolved against ``TOKENIZER_DIR``. The ``version`` combines the file name with a content
    hash, so counts from a changed vocabulary never mix with older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str = DEFAULT_VOCABULARY,
        pieces: str = PRETOKENIZE_PATTERN,
    ):
        if "/" not in path:
            if "TOKENIZER_DIR" not in os.environ:
                raise FileNotFoundError(
                    f"Give the full path of {path}, or name its folder in TOKENIZER_DIR"
                )
            path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{path}"
        vocabulary = Files(spark).read(path)
        self.version = f"{PurePosixPath(path).stem}@{hashlib.sha256(vocabulary + pieces.encode()).hexdigest()[:8]}"
        self._counter = _LazyTokenCounter(vocabulary, pieces)

    def count(self, text: Column | str) -> Column:
        """Return a text's token count, or 0 if it is null or empty. Special tokens are encoded as ordinary text."""
        return map_texts(text, self._counter.count, "bigint")
