"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random sign vector. A trigram's vector is the elementwise product of its
letter vectors, each rotated by its position. A text's profile is the sum of its trigram vectors,
and a language's prototype is the sum of its texts' profiles. The predicted language is the one
whose prototype has the highest cosine similarity to the text's profile.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.arrays import (
    lengths_to_offsets,
    find_runs,
    value_counts,
    slice_text_batches,
    utf8_bytes,
)
from lakeward.llm.frames import map_texts, deduplicate_by_key
from lakeward.operators.joins import lookup_join
from lakeward.workspace import materialize

UNDETERMINED = "und"
# Prototypes are broadcast, so the number of languages is limited.
MAX_LANGUAGES = 4096

_TRIGRAM_BATCH_SIZE = 1024
# Texts share a size bucket if their trigram counts round to the same power of this ratio.
_SIZE_BUCKET_RATIO = 2**0.5


@dataclass(frozen=True)
class LetterSpace:
    """Random letter vectors. More ``dimensions`` (a multiple of 8) separate closer languages."""

    dimensions: int = 2048
    seed: int = 0

    @property
    def chance_score(self) -> float:
        """The cosine similarity noise floor for unrelated profiles: three standard deviations."""
        return 3 / self.dimensions**0.5

    def profiles(self, texts: pa.Array, groups: np.ndarray | None = None) -> np.ndarray:
        """Return one profile per text, or the summed profile for each zero-based id in ``groups``.

        Trigrams are weighted by the square root of their frequency, and all texts that contain a
        letter have equal weight.
        """
        return self.sized_profiles(texts, groups)[0]

    def sized_profiles(
        self, texts: pa.Array, groups: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``profiles`` and the trigram count of each text."""
        alphabet, trigrams, text_indices, counts = _count_trigrams(texts)
        sizes = np.bincount(text_indices, counts, len(texts)).astype(np.int64)
        weights = np.sqrt(counts / sizes[text_indices])
        groups = np.arange(len(texts)) if groups is None else groups
        group_ids = groups[text_indices]
        n_groups = groups.max() + 1
        letter_vectors = np.stack(
            [self.letter_bits(code_point) for code_point in alphabet]
        )
        rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
        run_starts, run_lengths = find_runs(trigrams)
        profiles = np.zeros((n_groups, self.dimensions), np.float32)
        for offset in range(0, len(run_starts), _TRIGRAM_BATCH_SIZE):
            batch = slice(offset, offset + _TRIGRAM_BATCH_SIZE)
            first, second, third = np.unravel_index(
                trigrams[run_starts[batch]], 3 * [len(alphabet)]
            )
            vectors = rotated[0][first] ^ rotated[1][second] ^ rotated[2][third]
            signs = (1 - 2 * np.unpackbits(vectors, axis=1).view(np.int8)).astype(
                np.float32
            )
            entries = slice(
                run_starts[offset], run_starts[offset] + run_lengths[batch].sum()
            )
            flat_indices = group_ids[entries] * len(vectors) + np.repeat(
                np.arange(len(vectors)), run_lengths[batch]
            )
            group_weights = np.bincount(
                flat_indices, weights[entries], n_groups * len(vectors)
            )
            profiles += group_weights.astype(np.float32).reshape(n_groups, -1) @ signs
        return profiles, sizes

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return a letter's bit-packed sign vector. XOR of the bits multiplies the signs."""
        stream = hashlib.shake_128(f"{self.seed} {code_point}".encode())
        return np.frombuffer(stream.digest(self.dimensions // 8), np.uint8)


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``prototypes`` of the learned ``languages``, stored as unit-length row vectors."""

    space: LetterSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, space: LetterSpace = LetterSpace()
    ) -> "LanguageProfiles":
        """Train on the full ``text`` of every document with a ``lang`` and at least one letter.

        Profiles are pre-aggregated within each task, so a dominant language does not cause skew.
        """
        labelled = deduplicate_by_key(docs, "doc_id", "text", "lang").filter(
            F.isnotnull("lang")
        )
        partial_sums = map_texts(
            labelled,
            partial(_sum_language_profiles, space),
            "lang string, part array<float>",
        )
        sums = (
            partial_sums.select("lang", F.posexplode("part"))
            .groupBy("lang", "pos")
            .sum("col")
        )
        vector = F.sort_array(F.collect_list(F.struct("pos", "sum(col)")))["sum(col)"]
        language_rows = sorted(
            sums.groupBy("lang").agg(vector).orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
        vectors = np.array([vector for _, vector in language_rows]).reshape(
            -1, space.dimensions
        )
        prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return cls(
            space,
            tuple(lang for lang, _ in language_rows),
            prototypes.astype(np.float32),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its full text's ``lang_pred`` and cosine similarity ``score``.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if no
        languages were learned. Ties are broken by language name. See ``deduplicate_by_key`` for
        how null ids, duplicate ids and extra columns are handled.
        """
        return self._scores(deduplicate_by_key(docs, "doc_id", "text")).drop(
            "n_trigrams"
        )

    def recognise(self, docs: DataFrame, baseline_fraction: float = 2 / 3) -> DataFrame:
        """Like ``identify``, but add a ``least_score`` threshold and a ``known`` flag for meeting it.

        Languages in the same script share trigrams, so a score above chance is weak evidence. The
        threshold is ``baseline_fraction`` of the baseline score, minus the noise floor. The
        baseline is the median score of the texts in ``docs`` in the same size bucket whose
        predicted and declared ``lang`` both equal this text's ``lang_pred``. Duplicate texts count
        once. A chance-level score is never enough, unless no languages were learned.
        """
        docs = deduplicate_by_key(docs, "doc_id", "text", "lang").withColumn(
            "digest", F.xxhash64("text")
        )
        size_bucket = F.round(
            F.log(_SIZE_BUCKET_RATIO, F.greatest("n_trigrams", F.lit(1)))
        ).cast("long")
        scores = materialize(
            self._scores(docs).withColumn("size", size_bucket), "language-scores"
        )
        noise_floor = self.space.chance_score if self.languages else 0.0
        min_score = F.greatest(
            baseline_fraction * F.col("usual") - noise_floor, F.lit(noise_floor)
        )
        return (
            lookup_join(
                scores, _compute_baseline_scores(scores), ["lang_pred", "size"], "left"
            )
            .select("doc_id", "lang_pred", "score", min_score.alias("least_score"))
            .withColumn("known", F.expr("score >= least_score"))
        )

    def _scores(self, docs: DataFrame) -> DataFrame:
        broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(self.prototypes)
        return map_texts(
            docs,
            partial(
                _predict_languages, self.space, self.languages, broadcast_prototypes
            ),
            f"{docs.drop('text').schema.toDDL()}, lang_pred string, score double, n_trigrams long",
        )


def _compute_baseline_scores(scores: DataFrame) -> DataFrame:
    """Compute the baseline (``usual``) score for each ``lang_pred`` and ``size`` bucket.

    Uses the median of the nearest labelled bucket. Scores grow at most with the square root of
    text length, so the baseline for shorter texts is scaled down accordingly.
    """
    labelled = scores.filter("lang = lang_pred").groupBy("lang_pred", "size", "digest")
    medians = (
        labelled.agg(F.min("score").alias("score"))
        .groupBy("lang_pred", F.col("size").alias("labelled_size"))
        .agg(F.median("score").alias("median"))
    )
    bucket_diff = F.col("size") - F.col("labelled_size")
    scaled_median = F.col("median") * F.pow(
        _SIZE_BUCKET_RATIO, F.least(bucket_diff, F.lit(0)) / 2
    )
    baseline = F.min_by(
        scaled_median, F.struct(F.abs(bucket_diff), "labelled_size")
    ).alias("usual")
    bucket_pairs = (
        scores.select("lang_pred", "size").distinct().join(medians, "lang_pred")
    )
    return materialize(
        bucket_pairs.groupBy("lang_pred", "size").agg(baseline), "usual-scores"
    )


def _count_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet's code points and parallel arrays of trigrams, text indices and counts.

    Entries are sorted by trigram, then text. Letters are lowercased, and each run of non-letters
    is collapsed to a single space.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.fill_null("")), "", " "
    )
    code_points = np.frombuffer(
        utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [
            ord(" "),
            *(
                code_point
                for code_point in unique_code_points
                if chr(code_point).isalpha()
            ),
        ]
    )
    alphabet_index = np.zeros(unique_code_points[-1] + 1, np.int64)
    alphabet_index[alphabet] = np.arange(len(alphabet))
    letters = alphabet_index[code_points]
    kept_positions = np.flatnonzero(
        np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])
    )
    letters = letters[kept_positions]

    # Adjacent texts share one padding space, so the trigram spanning that boundary is dropped.
    boundaries = kept_positions.searchsorted(
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(boundaries))
    trigrams = (letters[:-2] * len(alphabet) + letters[1:-1]) * len(alphabet) + letters[
        2:
    ]
    keys, counts = value_counts(
        (trigrams * len(texts) + text_indices[2:])[
            text_indices[1:-1] == text_indices[2:]
        ]
    )
    return alphabet, *np.divmod(keys, len(texts)), counts


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slice_text_batches(batches, 2**20, row_bytes=1024)


def _sum_language_profiles(
    space: LetterSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _slice_batches(batches):
        languages = docs["lang"].dictionary_encode()
        sums = space.profiles(
            docs["text"], languages.indices.to_numpy().astype(np.int64)
        )
        partial_sums = pa.record_batch(
            {"lang": languages.dictionary, "part": list(sums)}
        )
        yield partial_sums.filter(sums.any(axis=1))


def _predict_languages(
    space: LetterSpace,
    languages: tuple[str, ...],
    prototypes: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*languages, UNDETERMINED])
    for docs in _slice_batches(batches):
        profiles, sizes = space.sized_profiles(docs["text"])
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        predictions = np.full(len(docs), len(languages))
        scores = np.zeros(len(docs))
        if languages:
            nonzero_rows = np.flatnonzero(norms)
            cosines = (
                profiles[nonzero_rows] / norms[nonzero_rows]
            ) @ prototypes.value.T
            predictions[nonzero_rows], scores[nonzero_rows] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1)
        scores = scores.clip(0, 1).round(4)
        passthrough_columns = {
            name: docs[name] for name in docs.column_names if name != "text"
        }
        yield pa.record_batch(
            passthrough_columns
            | {
                "lang_pred": labels.take(predictions),
                "score": scores,
                "n_trigrams": sizes,
            }
        )
