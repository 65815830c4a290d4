"""Find the maximal repeats in one shard of passages using an enhanced suffix array.

Suffixes that share a prefix form an interval of the suffix array, and the intervals nest as a
tree. A single stack-based scan of the longest common prefix (LCP) array traverses that tree
bottom-up. An interval is a maximal repeat if its suffixes are not all preceded by the same byte
(Abouelhoda, Kurtz and Ohlebusch, 2004). Suffixes end at passage boundaries, and a passage's first
byte has no predecessor.
"""

from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.batches import concat_ranges
from turnout.llm.shingles import GOLDEN_GAMMA, uint64_windows, mix64

_LEFT_DIVERSE = 256
_ROOT = 0


@dataclass(frozen=True)
class IntervalTree:
    """Sorted suffixes and their LCP intervals as parallel arrays. Interval 0 is the empty root."""

    suffixes: np.ndarray
    suffix_docs: np.ndarray
    innermost: np.ndarray

    length: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    parent: np.ndarray
    first_doc: np.ndarray
    maximal: np.ndarray

    def groups(self) -> np.ndarray:
        """Return the indices of the intervals that are maximal repeats."""
        return np.flatnonzero(self.maximal & (self.length > 0))

    def occurrences(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and group of every occurrence of the given groups."""
        sizes = self.stop[groups] - self.first[groups]
        return self.suffixes[concat_ranges(self.first[groups], sizes)], np.repeat(
            groups, sizes
        )

    def later_occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the occurrences outside their group's first document, excluding nested ones."""
        nearest_maximal = self._climb(~self.maximal)[self.innermost]
        earlier_doc_ancestor = self.parent[
            self._climb(self.first_doc == self.first_doc[self.parent])
        ]
        groups = np.where(
            self.first_doc[nearest_maximal] < self.suffix_docs,
            nearest_maximal,
            earlier_doc_ancestor[nearest_maximal],
        )
        order = np.flatnonzero(groups != _ROOT)
        order = order[np.argsort(self.suffixes[order])]
        positions = self.suffixes[order]
        groups = groups[order]
        max_end = np.maximum.accumulate(positions + self.length[groups])
        extends_coverage = np.diff(max_end, prepend=0) > 0
        return positions[extends_coverage], groups[extends_coverage]

    def _climb(self, skip_mask: np.ndarray) -> np.ndarray:
        """Return each interval's nearest ancestor, including itself, not set in ``skip_mask``."""
        ancestors = np.where(skip_mask, self.parent, np.arange(len(skip_mask)))
        while not np.array_equal(ancestors[ancestors], ancestors):
            ancestors = ancestors[ancestors]
        return ancestors


def _find_left_diverse_suffixes(
    windows64: np.ndarray, preceding: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the positions whose first ``window`` bytes occur after at least two different bytes.

    No other suffix can start a maximal repeat of that length, so only these need sorting. Hash
    collisions only add false positives, and equal windows are always selected together.
    """
    n_windows = len(windows64) - window
    hashes = np.zeros(n_windows, np.uint64)
    for shift in (*range(0, window - 8, 8), window - 8):
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
        hashes += windows64[shift : shift + n_windows]
    position_mask = np.uint64((1 << n_windows.bit_length()) - 1)
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    hashes = mix64(hashes[positions]) & ~position_mask | positions.view(np.uint64)
    hashes.sort()
    positions = (hashes & position_mask).view(np.int64)
    same_hash = (hashes[1:] ^ hashes[:-1]) <= position_mask
    left = preceding[positions]
    class_ids = np.cumsum(np.concatenate([[False], ~same_hash]), dtype=np.int32)
    is_diverse = np.zeros(len(class_ids), bool)
    is_diverse[
        class_ids[1:][
            same_hash & ((left[1:] != left[:-1]) | (left[1:] == _LEFT_DIVERSE))
        ]
    ] = True
    return np.sort(positions[is_diverse[class_ids]])


def _common_prefix_lengths(
    windows64: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions, capped at ``limits``."""
    lcp = np.zeros(len(a), np.int64)
    active_pairs = np.flatnonzero(limits)
    while len(active_pairs):
        n_matched = lcp[active_pairs]
        diff_bits = (
            windows64[a[active_pairs] + n_matched]
            ^ windows64[b[active_pairs] + n_matched]
        )
        n_matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        lcp[active_pairs] = n_matched
        active_pairs = active_pairs[
            (diff_bits == 0) & (n_matched < limits[active_pairs])
        ]
    return np.minimum(lcp, limits)


def _sort_suffixes(
    data: np.ndarray,
    windows64: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the selected suffixes and each one's LCP length with the next.

    A suffix is a sequence of phrases, each extending through the next selected position's window.
    Only a passage's last phrase can be a prefix of another, so suffixes can be sorted by phrase
    rank, and prefix doubling runs over phrases instead of bytes.
    """
    n_suffixes, raw = len(starts), data.tobytes()
    is_last = np.append(ends[1:] != ends[:-1], True)
    stops = np.where(is_last, ends, np.roll(starts, -1) + window)
    spans = zip(memoryview(starts), memoryview(stops))
    phrases = pa.array(
        (raw[start:stop] for start, stop in spans), pa.large_binary(), size=n_suffixes
    )
    ranks = np.append(pc.rank(phrases, tiebreaker="dense").to_numpy(), 0).astype(
        np.int32
    )
    jumps = np.append(
        np.where(is_last, n_suffixes, np.arange(1, n_suffixes + 1)), n_suffixes
    ).astype(np.int32)
    levels = [(ranks, jumps)]
    while ranks.max() < n_suffixes and jumps.min() < n_suffixes:
        _, ranks = np.unique(
            ranks.astype(np.int64) << 32 | ranks[jumps], return_inverse=True
        )
        ranks = ranks.astype(np.int32)
        jumps = jumps[jumps]
        levels.append((ranks, jumps))
    order = np.argsort(ranks[:-1], kind="stable")

    a, b = order[:-1], order[1:]
    for ranks, jumps in reversed(levels):
        skip = (ranks[a] == ranks[b]) & (jumps[a] < n_suffixes)
        a = np.where(skip, jumps[a], a)
        b = np.where(skip, jumps[b], b)
    remaining = np.minimum(ends[a] - starts[a], ends[b] - starts[b])
    same_rank = ranks[a] == ranks[b]
    remaining = np.where(
        same_rank,
        remaining,
        _common_prefix_lengths(windows64, starts[a], starts[b], remaining * ~same_rank),
    )
    return order, np.append(starts[a] - starts[order[:-1]] + remaining, 0)


def _scan(
    suffixes: np.ndarray, lcp: np.ndarray, preceding: np.ndarray, doc_ids: np.ndarray
) -> IntervalTree:
    """Build the tree bottom-up, propagating the left byte and first document to each parent."""
    length, first, stop, parent, first_doc = (array("q", [0]) for _ in range(5))
    left_byte = array("q", [_LEFT_DIVERSE])
    innermost = array("q")
    stack = [_ROOT]
    for index, (depth, left, doc_id) in enumerate(
        zip(*map(memoryview, (lcp, preceding, doc_ids)))
    ):
        start, child = index, None
        while True:
            top = stack[-1]
            if depth > length[top]:
                top = len(length)
                stack.append(top)
                length.append(depth)
                first.append(start)
                stop.append(0)
                parent.append(_ROOT)
                left_byte.append(left)
                first_doc.append(doc_id)
            else:
                if left != left_byte[top]:
                    left_byte[top] = _LEFT_DIVERSE
                if doc_id < first_doc[top]:
                    first_doc[top] = doc_id
            if child is None:
                innermost.append(top)
            else:
                parent[child] = top
            if depth == length[top]:
                break
            child = stack.pop()
            stop[child] = index + 1
            start = first[child]
            left = left_byte[child]
            doc_id = first_doc[child]
    columns = map(np.array, (innermost, length, first, stop, parent, first_doc))
    return IntervalTree(
        suffixes, doc_ids, *columns, np.array(left_byte) == _LEFT_DIVERSE
    )


def build_interval_tree(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, min_length: int
) -> IntervalTree:
    """Build the tree of repeats of at least ``min_length`` bytes. No passage may be shorter."""
    windows64 = np.array(uint64_windows(data))
    preceding = np.roll(data, 1).astype(np.int16)
    preceding[offsets[:-1]] = _LEFT_DIVERSE
    starts = _find_left_diverse_suffixes(windows64, preceding, offsets, min_length)
    passage_ids = np.searchsorted(offsets, starts, "right") - 1
    order = lcp = starts
    if len(starts):
        order, lcp = _sort_suffixes(
            data, windows64, starts, offsets[passage_ids + 1], min_length
        )
    lcp = np.where(lcp >= min_length, lcp, 0)
    return _scan(
        starts[order], lcp, preceding[starts[order]], doc_ids[passage_ids[order]]
    )
