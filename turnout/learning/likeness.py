"""Vectorised similarity features for a tile's raw and canonical titles, computed on executors."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

NUM_FEATURES = 9
_SET_FIELDS = ("spelling", "trigrams", "words")
# Below this many pairs, aggregating duplicate examples costs more than it saves.
_AGGREGATION_THRESHOLD = 250_000


class _CanonicalIndex:
    """Inverted index over the comparison fields of a tile's canonical titles, sorted by name."""

    def __init__(self, titles: list[dict]):
        self.titles = sorted(titles, key=lambda title: title["session_name"])
        self.names = [title["session_name"] for title in self.titles]
        self.sizes = np.array([_set_sizes(title) for title in self.titles]).T
        postings = defaultdict(list)
        for idx, title in enumerate(self.titles):
            initials = title["initials"]
            keys = {field: title[field] for field in _SET_FIELDS} | {
                "ending": [initials[start:] for start in range(len(initials) - 1)],
                "first": title["words"][:1] or [None],
                "name": [title["session_name"]],
            }
            for field, values in keys.items():
                for value in values:
                    postings[field, value].append(idx)
        self._holders = {key: np.array(indices) for key, indices in postings.items()}

    def holding(self, field: str, values: Iterable[str | None]) -> np.ndarray:
        """Count how many of ``values`` each canonical title has in ``field``."""
        hits = [
            self._holders[field, value]
            for value in values
            if (field, value) in self._holders
        ]
        return np.bincount(
            np.concatenate([np.empty(0, int), *hits]), minlength=len(self.names)
        )

    def overlap(self, raw: dict) -> list[np.ndarray]:
        """Return each title's overlap with ``raw``: set intersection sizes, then four flag bits."""
        intersection_sizes = [self.holding(field, raw[field]) for field in _SET_FIELDS]
        flags = 8 * self.holding("first", raw["words"][:1] or [None])
        flags[self.holding("ending", raw["words"]) > 0] += 4
        for idx in np.flatnonzero(intersection_sizes[1] == self.sizes[1]):
            letters = self.titles[idx]["letters"]
            flags[idx] += (letters == raw["letters"]) + 2 * (letters in raw["letters"])
        return [*intersection_sizes, flags]

    def signals(self, raw: dict) -> np.ndarray:
        """Compute the similarity features between the raw title and each canonical title."""
        return _pair_features(self.overlap(raw), _set_sizes(raw), self.sizes)


def _set_sizes(title: dict) -> tuple[int, ...]:
    return tuple(len(title[field]) for field in _SET_FIELDS)


def _pair_features(
    overlap: Sequence[np.ndarray], raw_sizes: Sequence[int], canonical_sizes: np.ndarray
) -> np.ndarray:
    """Build the feature matrix, with one row per title pair.

    Features are the Jaccard similarity of the spellings, trigram and word containment in both
    directions, and flags for exact, substring, abbreviation and first-word matches.
    """
    spelling, trigrams, words, flags = overlap
    fractions = (
        (spelling, raw_sizes[0] + canonical_sizes[0] - spelling),
        (trigrams, raw_sizes[1]),
        (trigrams, canonical_sizes[1]),
        (words, raw_sizes[2]),
        (words, canonical_sizes[2]),
    )
    ratios = [
        numerator / np.maximum(denominator, 1) for numerator, denominator in fractions
    ]
    return np.array([*ratios, *(flags >> bit & 1 for bit in range(4))]).T


def _split_tile(tile: pa.Table) -> tuple[list[dict], _CanonicalIndex]:
    titles = tile.to_pylist()
    raw_titles = [title for title in titles if not title["is_canonical"]]
    return raw_titles, _CanonicalIndex(
        [title for title in titles if title["is_canonical"]]
    )


def _to_list_array(signals: np.ndarray) -> pa.Array:
    offsets = np.arange(0, signals.size + 1, NUM_FEATURES, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, signals.ravel())


def pairs(tile: pa.Table, model: tuple[np.ndarray, float, int] | None) -> pa.Table:
    """Return the tile's pairs or, given (weights, intercept, decimals), the best per raw title."""
    raw_titles, canonical = _split_tile(tile)
    names, candidates, feature_chunks = [], [], []
    for raw in raw_titles:
        features, selected = canonical.signals(raw), range(len(canonical.names))
        if model:
            weights, intercept, decimals = model
            probabilities = 1 / (
                1 + np.exp(-(features * weights).sum(axis=1) - intercept)
            )
            selected = [probabilities.round(decimals).argmax()]
        names += [raw["session_name"]] * len(selected)
        candidates += [canonical.names[idx] for idx in selected]
        feature_chunks.append(features[selected])
    columns = pa.repeat(tile["club_id"][0], len(names)), names, candidates
    return pa.table(
        [*columns, _to_list_array(np.concatenate(feature_chunks))],
        names=["club_id", "session_name", "candidate", "signals"],
    )


def _count_examples(
    raw_titles: list[dict], canonical: _CanonicalIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield deduplicated examples and their counts, grouping raw titles by their set sizes."""
    sizes, size_class = np.unique(canonical.sizes, axis=1, return_inverse=True)
    by_size = defaultdict(list)
    for raw in raw_titles:
        by_size[_set_sizes(raw)].append(raw)
    for raw_sizes, group in by_size.items():
        shape = (*(size + 1 for size in raw_sizes), 16, sizes.shape[1], 2)
        codes = []
        for raw in group:
            labels = canonical.holding("name", [raw["true_name"]])
            multi_index = (*canonical.overlap(raw), size_class.ravel(), labels)
            codes.append(np.ravel_multi_index(multi_index, shape))
        unique_codes, counts = np.unique(np.concatenate(codes), return_counts=True)
        *overlap, classes, labels = np.unravel_index(unique_codes, shape)
        yield _pair_features(overlap, raw_sizes, sizes[:, classes]), labels, counts


def examples(tile: pa.Table) -> pa.Table:
    """Return ``signals`` and ``label`` for the tile's pairs; a row represents ``count`` pairs."""
    raw_titles, canonical = _split_tile(tile)
    if len(raw_titles) * len(canonical.names) >= _AGGREGATION_THRESHOLD:
        chunks = _count_examples(raw_titles, canonical)
    else:
        unit_counts = np.ones(len(canonical.names), np.int64)
        chunks = (
            (
                canonical.signals(raw),
                canonical.holding("name", [raw["true_name"]]),
                unit_counts,
            )
            for raw in raw_titles
        )
    features, labels, counts = map(np.concatenate, zip(*chunks))
    return pa.table(
        {"signals": _to_list_array(features), "label": labels > 0, "count": counts}
    )
