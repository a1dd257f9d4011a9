"""Compute each text's set of word shingles as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakeward.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, find_runs


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's shingles of ``width`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields one shingle, and a null or blank text yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    word_counts = word_lists.value_lengths().fill_null(0).to_numpy()
    words = word_lists.flatten().dictionary_encode()
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))

    # Zero-pad each text so shingles never cross into the next, and short texts fill one shingle.
    padded = np.insert(
        hashes[words.indices.to_numpy()],
        lengths_to_offsets(word_counts)[1:].repeat(width),
        0,
    )
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> 32
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(lengths_to_offsets(word_counts + width), sizes)
    )
    return [
        doc_shingles[find_runs(doc_shingles)[0]] for doc_shingles in sorted_shingles
    ]
