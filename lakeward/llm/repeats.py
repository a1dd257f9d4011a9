"""Detect repetition within and across texts, which a low-order n-gram model cannot capture."""

import numpy as np
import pyarrow as pa

from lakeward.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    span_indices,
    utf8_bytes,
)

# Two 64-bit words cover five characters even in three-byte scripts, so repeats are rare in prose.
SHINGLE_BYTES = 16
SPAN_BYTES = 256

_HASH_BITS = 40


class ByteShingles:
    """Hashes of all shingles of ``SHINGLE_BYTES`` in each text. Null or shorter texts have none."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        words = np.ndarray(
            len(data) + 8, "<u8", data.tobytes() + bytes(SHINGLE_BYTES), strides=1
        )
        mixed = words[:-8] * HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> 32 ^ words[8:]) * HASH_MULTIPLIER >> 64 - _HASH_BITS
        self._counts = np.maximum(np.diff(offsets) - SHINGLE_BYTES + 1, 0)
        self._hashes = hashes[span_indices(offsets[:-1], self._counts)].view(np.int64)

    def looped(self) -> np.ndarray:
        """Count the shingles in each text that duplicate an earlier one in the same span.

        Texts are split into spans of ``SPAN_BYTES``, so the repetition ratio does not grow with
        text length, and refrains or quoted passages contribute little.
        """
        is_span_start = (
            span_indices(np.zeros_like(self._counts), self._counts) % SPAN_BYTES == 0
        )
        keys = np.sort(is_span_start.cumsum() << _HASH_BITS | self._hashes)
        is_duplicate = np.append(False, keys[1:] == keys[:-1])
        return np.diff(
            lengths_to_offsets(is_duplicate)[lengths_to_offsets(self._counts)]
        )

    def families(self) -> pa.Array:
        """Return each text's MinHash, or null if it has no shingles.

        Duplicates share this value, but so can texts with only one shingle in common.
        """
        min_hashes = np.minimum.reduceat(
            np.append(self._hashes, 2**_HASH_BITS), lengths_to_offsets(self._counts)
        )
        return pa.array(min_hashes[:-1], mask=self._counts == 0)
