"""Wu-Manber (1994) multi-pattern search over sequences of word IDs."""

import numpy as np

from tillhouse.llm.batches import expand_ranges

# Words per segment. The search is vectorised, with one cursor per segment.
_SEGMENT_LENGTH = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash(words: np.ndarray, starts: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Hash the ``length`` words beginning at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + words[starts + offset]) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class WuManber:
    """Finds all occurrences of fixed-length patterns, given as start offsets into an array of unsigned word IDs.

    A window of the pattern length slides over the text. Its last few words (the block) are hashed and looked up in a
    shift table, which gives how far the window can advance without missing a match. When the shift is zero, the block
    and prefix hashes select a bucket of candidate patterns, which are compared with the window word by word.

    Overlapping patterns share their words and blocks, so each uses only about 50 bytes regardless of length.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self.pattern_words = words
        self.pattern_starts = starts.astype(np.int32)
        self.length = length
        self.block = min(3, (self.length + 1) // 2)
        self.before_block = self.length - self.block
        num_blocks = (
            np.diff(np.sort(starts), append=len(words))
            .clip(max=self.before_block + 1)
            .sum()
        )
        self.table_bits = max(16, int(16 * num_blocks).bit_length())

        self.shifts = np.full(
            1 << self.table_bits, self.before_block + 1, np.min_scalar_type(self.length)
        )
        for offset in range(self.before_block + 1):
            self.shifts[_hash(words, starts + offset, self.block, self.table_bits)] = (
                self.before_block - offset
            )

        buckets = self._bucket(words, starts)
        self.by_bucket = np.argsort(buckets).astype(np.int32)
        self.buckets = buckets[self.by_bucket]

    def _suffix(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash(words, starts + self.before_block, self.block, self.table_bits)

    def _bucket(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._suffix(words, starts) << 24 | _hash(
            words, starts, self.before_block, 24
        )

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Return the start offsets of the windows that the shift table cannot rule out."""
        num_windows = len(words) - self.length + 1
        cursors = np.arange(0, num_windows, _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, num_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._suffix(words, cursors)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_starts)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlaps, in no particular order."""
        starts = self.candidates(words)
        buckets = self._bucket(words, starts)
        window_idx, entry_idx = expand_ranges(
            *(
                np.searchsorted(self.buckets, buckets, side)
                for side in ("left", "right")
            )
        )
        starts = starts[window_idx]
        pattern_idx = self.by_bucket[entry_idx]
        for offset in range(self.length):
            is_match = (
                words[starts + offset]
                == self.pattern_words[self.pattern_starts[pattern_idx] + offset]
            )
            starts = starts[is_match]
            pattern_idx = pattern_idx[is_match]
        return starts, pattern_idx
