"""Encode texts as token ids using a tokenizer file from the tokenizers library.

Many tokenizers lowercase their input, drop whitespace and never emit a token that crosses a word
boundary. A text's ids are then the concatenation of its words' ids, so each distinct word is
encoded only once, which is several times faster. Other tokenizers, and texts that contain a
special token, fall back to full-text encoding.
"""

import os
import re
import string
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakeward.llm.arrays import lengths_to_offsets, span_indices, utf8_bytes

ID_TYPE = np.dtype("<u4")

# Limits on each Python worker's word cache: number of entries and characters per word.
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 256
_PROBE_TEXT = f" One TWO,  three...\n\n(four)\t56 Ten's é{string.punctuation} x{string.punctuation}\r\n"
# Whether a letter and its combining accent compose into one character may depend on its case.
_ACCENTED_PATTERN = r"[a-z]\p{M}"

_SPACE, _LETTER, _MARK = 1, 2, 3
_BYTE_CLASSES = bytes(
    _SPACE * (char in string.whitespace)
    + _LETTER * (char in string.ascii_letters)
    + _MARK * (char in string.punctuation)
    for char in map(chr, range(256))
)


class TextEncoder:
    """Encoder created on the driver and used in tasks, which do not need the tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE).tobytes()
        words = _pretokenize(pa.array([_PROBE_TEXT]))[0].to_pylist()
        can_encode_by_word = _encode_text(tokenizer, _PROBE_TEXT) == b"".join(
            _encode_text(tokenizer, word) for word in words
        )
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._needs_whole_text = (
            "|".join([_ACCENTED_PATTERN, *map(re.escape, special_tokens)])
            if can_encode_by_word
            else "^"
        )
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, _word_end_mask(tokenizer), {})
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text.

        Each text is terminated by the end id. Null texts are treated as empty.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._shared.value[0]
        texts = texts.fill_null("")
        needs_fallback = pc.match_substring_regex(
            texts, self._needs_whole_text, ignore_case=True
        )
        words, cumulative_counts = _pretokenize(pc.if_else(needs_fallback, "", texts))
        words = words.dictionary_encode()
        encoded = self._recall(words.dictionary.to_numpy(zero_copy_only=False).tolist())

        # Append a suffix to each text's words: its fallback ids, if any, followed by the end id.
        suffix_indices = np.arange(len(texts))
        part_indices = words.indices.to_numpy().astype(int)
        part_indices = np.insert(
            part_indices, cumulative_counts, len(encoded) + suffix_indices
        )
        fallback_texts = pc.if_else(needs_fallback, texts, "").to_pylist()
        encoded += [
            _encode_text(tokenizer, text) + self._end if text else self._end
            for text in fallback_texts
        ]
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        lengths = sizes[part_indices]
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)[
            span_indices(lengths_to_offsets(sizes)[part_indices], lengths)
        ]
        return ids, np.diff(
            lengths.cumsum()[cumulative_counts + suffix_indices], prepend=0
        )

    def _recall(self, words: list[str]) -> list[bytes]:
        tokenizer, word_end_mask, cache = self._shared.value
        encoded = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if word_end_mask.any():
            for batch_indices in batched(
                (i for i in cache_misses if words[i].isalpha()), _WORDS_PER_CALL
            ):
                encoded_batch = _encode_words(
                    tokenizer, word_end_mask, [words[i] for i in batch_indices]
                )
                for i, ids in zip(batch_indices, encoded_batch):
                    encoded[i] = ids
        for i in cache_misses:
            if encoded[i] is None:
                encoded[i] = _encode_text(tokenizer, words[i])
        indices_to_cache = cache_misses[: _MAX_CACHED_WORDS - len(cache)]
        cache.update(
            (words[i], encoded[i])
            for i in indices_to_cache
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return encoded


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase words, split before punctuation, and the cumulative word count per text."""
    data, text_offsets = utf8_bytes(pc.ascii_lower(texts))
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[:-1] == _SPACE) | (
        byte_classes[:-1] == _LETTER
    ) & (byte_classes[1:] == _MARK)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pc.ascii_rtrim_whitespace(words), word_offsets.searchsorted(text_offsets[1:])


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return mask


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE).tobytes()


def _encode_words(
    tokenizer: Tokenizer, word_end_mask: np.ndarray, words: list[str]
) -> list[bytes]:
    """Encode words in one call. Return an empty list if the tokenizer's word count differs."""
    ids = _encode_text(tokenizer, " ".join(words))
    end_offsets = (
        np.flatnonzero(word_end_mask[np.frombuffer(ids, ID_TYPE)]) + 1
    ) * ID_TYPE.itemsize
    if len(end_offsets) != len(words):
        return []
    return [ids[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()])]
