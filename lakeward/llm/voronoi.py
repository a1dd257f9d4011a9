"""Voronoi partitioning of sets by Jaccard distance, and a similarity join within a single task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lakeward.llm.arrays import lengths_to_offsets, find_runs, span_indices

# Each split adds two bits to a member's `exempt` mask, and pairs that share a bit are skipped.
# GUEST marks members replicated from another cell; two of them are compared in the home cell of
# one. ANCHORED marks members that link to the pivot, so two of them are already connected.
GUEST, ANCHORED = 1, 2

# Unrelated texts are at distance 1 from every pivot and would fall in every replication window.
# Cells are therefore capped at this radius, and sets outside all of them form an outlier cell.
_RADIUS = 0.5
_EPSILON = 1e-9
_MAX_DEPTH = 16


@dataclass(frozen=True)
class LinkRule:
    """Rule that links two sets if their Jaccard similarity is at least ``percent`` percent.

    Unless ``every_link`` is set, only enough links to preserve connected components are reported.
    """

    percent: int = 80
    pivots: int = 8
    every_link: bool = False

    @property
    def reach(self) -> float:
        return (100 - self.percent) / 100


@dataclass(frozen=True)
class Cell:
    """A cell's ``members``, including replicas, with their flag bits and distances to ``pivot``."""

    pivot: int
    members: np.ndarray
    bits: np.ndarray
    distances: np.ndarray


class JaccardIndex:
    """Inverted index for computing exact Jaccard distances between non-empty sets.

    Each set is stored as its symmetric difference from the majority set. This preserves pairwise
    differences and reduces near-duplicates to a few entries each.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        shingles = np.concatenate(sets)
        order = shingles.argsort()
        set_indices = np.arange(len(sets)).repeat(self._sizes)[order]
        _, doc_freqs = find_runs(shingles[order])
        is_majority = 2 * doc_freqs > len(sets)
        is_missing = np.ones((is_majority.sum(), len(sets)), bool)
        is_missing[
            np.arange(len(is_missing)).repeat(doc_freqs[is_majority]),
            set_indices[is_majority.repeat(doc_freqs)],
        ] = False

        self._postings = np.concatenate(
            [set_indices[~is_majority.repeat(doc_freqs)], is_missing.nonzero()[1]]
        )
        self._lengths = np.concatenate(
            [doc_freqs[~is_majority], len(sets) - doc_freqs[is_majority]]
        )
        self._starts = lengths_to_offsets(self._lengths)
        self._oddities = np.bincount(self._postings, minlength=len(sets))
        entries = np.arange(len(self._lengths)).repeat(self._lengths)[
            self._postings.argsort()
        ]
        self._entries = np.split(entries, lengths_to_offsets(self._oddities)[1:-1])

    def distances(self, set_index: int) -> np.ndarray:
        """Return the Jaccard distance from the given set to every indexed set."""
        entries = self._entries[set_index]
        postings = self._postings[
            span_indices(self._starts[entries], self._lengths[entries])
        ]
        diff_sizes = (
            self._oddities
            + len(entries)
            - 2 * np.bincount(postings, minlength=len(self._sizes))
        )
        return 2 * diff_sizes / (self._sizes + self._sizes[set_index] + diff_sizes)


def split(
    index: JaccardIndex, candidates: np.ndarray, rule: LinkRule
) -> Iterator[Cell]:
    """Yield cells around well-separated pivots chosen from ``candidates``, most central first.

    By the triangle inequality, a set that links to a member of another cell is at most
    ``2 * rule.reach`` further from that cell's pivot than from its own. It is replicated to such
    cells with the ``GUEST`` flag, but only to earlier ones, so each pair is compared once.
    """
    candidate_distances = np.stack(
        [index.distances(candidate) for candidate in candidates]
    )
    pairwise_distances = candidate_distances[:, candidates]
    selected = []
    for i in pairwise_distances.sum(axis=1).argsort(kind="stable"):
        if (pairwise_distances[i, selected] > _RADIUS).all():
            selected.append(i)
    min_distances = candidate_distances[selected].min(axis=0)
    home_cells = np.where(
        min_distances <= _RADIUS,
        candidate_distances[selected].argmin(axis=0),
        len(selected),
    )
    replication_window = (
        np.minimum(min_distances + 2 * rule.reach, _RADIUS + rule.reach) + _EPSILON
    )

    for cell_id, i in enumerate(selected):
        members = np.flatnonzero(
            (home_cells >= cell_id) & (candidate_distances[i] <= replication_window)
        )
        distances = candidate_distances[i, members]
        links_to_pivot = (distances <= rule.reach) & (not rule.every_link)
        yield Cell(
            candidates[i],
            members,
            GUEST * (home_cells[members] > cell_id) + ANCHORED * links_to_pivot,
            distances,
        )
    outliers = np.flatnonzero(home_cells == len(selected))
    yield Cell(
        candidates[0],
        outliers,
        np.zeros_like(outliers),
        candidate_distances[0, outliers],
    )


def join(
    ids: np.ndarray,
    sets: Sequence[np.ndarray],
    exempt_masks: np.ndarray,
    rule: LinkRule,
    depth: int = _MAX_DEPTH,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Self-join ``sets`` by similarity, yielding links as (id, matched ids, distances).

    Cells are split recursively for as long as that reduces the number of candidate pairs.
    """
    if len(ids) < 2 or np.bitwise_and.reduce(exempt_masks):
        return
    if len(ids) <= rule.pivots or not depth:
        yield from _compare_sets(ids, JaccardIndex(sets), exempt_masks, rule)
        return
    candidates = np.random.default_rng(depth).choice(
        len(ids), rule.pivots, replace=False
    )
    cells = list(split(JaccardIndex(sets), candidates, rule))
    reduces_pairs = sum(len(cell.members) ** 2 for cell in cells) < len(ids) ** 2
    for cell in cells:
        members = cell.members
        links_to_pivot = (cell.bits >= ANCHORED) & (members != cell.pivot)
        yield ids[cell.pivot], ids[members[links_to_pivot]], cell.distances[
            links_to_pivot
        ]
        cell_masks = exempt_masks[members] << 2 | cell.bits
        cell_sets = [sets[i] for i in members]
        yield from join(
            ids[members], cell_sets, cell_masks, rule, depth - 1 if reduces_pairs else 0
        )


def _compare_sets(
    ids: np.ndarray, index: JaccardIndex, exempt_masks: np.ndarray, rule: LinkRule
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query the index for each set's matches, skipping sets with the most common exempt bit."""
    flags = (exempt_masks[:, None] >> np.arange(63) & 1).astype(bool)
    skip_query = flags[:, flags.sum(axis=0).argmax()]
    indices = np.arange(len(ids))
    labels = indices.copy()
    for i in indices[~skip_query]:
        distances = index.distances(i)
        is_candidate = (exempt_masks & exempt_masks[i] == 0) & (
            skip_query | (indices > i)
        )
        matches = indices[
            is_candidate & (distances <= rule.reach) & (labels != labels[i])
        ]
        if len(matches) and not rule.every_link:
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            matches = matches[first_indices]
            labels[np.isin(labels, matched_labels)] = labels[i]
        yield ids[i], ids[matches], distances[matches]
