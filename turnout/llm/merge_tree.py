"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` packed into its low
bits. Each internal node stores the minimum of its children, so the root is the leftmost pair with
the lowest rank. A merge updates three leaves in O(log n) time, and a word is finished when the root
holds no valid rank. Symbols stay in place as a linked list, terminated by a blank sentinel in the
last position.
"""

import numpy as np
import pandas as pd

from turnout.llm.batches import concat_ranges

_BLANK = -1
_NO_MERGE = 1 << 30
# Below this many words of the same padded size, vectorised merging is slower than a per-word loop.
_VECTORISE_THRESHOLD = 24


class MergeTable:
    """Lookup table of BPE merges, mapping token id pairs to merged ids in priority order."""

    def __init__(self, merges: dict[tuple[int, int], int]):
        self.rank_of = {
            left << 32 | right: rank for rank, (left, right) in enumerate(merges)
        }
        self.pairs = pd.Index(self.rank_of, np.int64)
        self.results = np.array([*merges.values()], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_MERGE`` if it cannot be merged."""
        indices = self.pairs.get_indexer(left << 32 | right)
        return np.where(indices < 0, _NO_MERGE, indices)


def _build_trees(words: np.ndarray, table: MergeTable) -> np.ndarray:
    """Build one segment tree per row. Node 1 is the root; node ``n`` has children 2n and 2n + 1."""
    size = words.shape[1]
    ranks = np.full(words.shape, _NO_MERGE)
    has_next = words[:, 1:] != _BLANK
    ranks[:, :-1][has_next] = table.ranks(
        words[:, :-1][has_next], words[:, 1:][has_next]
    )
    levels = [ranks * size + np.arange(size)]
    while levels[-1].shape[1] > 1:
        levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
    return np.hstack([levels[-1], *reversed(levels)])


def _merge_word(word: np.ndarray, segment_tree: np.ndarray, table: MergeTable) -> None:
    """Apply BPE merges to a single word in place."""
    size = len(word)
    symbols = memoryview(word)
    tree = memoryview(segment_tree)
    results = memoryview(table.results)
    next_pos = memoryview(np.arange(1, size + 1))
    prev_pos = memoryview(np.arange(-1, size - 1) % size)

    def update(pos: int, pair: int) -> None:
        node = size + pos
        min_key = table.rank_of.get(pair, _NO_MERGE) * size + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    while tree[1] < _NO_MERGE * size:
        rank, pos = divmod(tree[1], size)
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[removed]
        symbols[pos], symbols[removed] = results[rank], _BLANK
        next_pos[pos], prev_pos[right] = right, pos
        update(removed, _BLANK)
        update(pos, symbols[pos] << 32 | symbols[right])
        update(left, symbols[left] << 32 | symbols[pos])


def _merge_vectorised(
    words: np.ndarray, segment_trees: np.ndarray, table: MergeTable
) -> None:
    """Apply BPE merges to a batch of words in place, one merge per unfinished word per step."""
    size = words.shape[1]
    symbols = words.ravel()
    trees = segment_trees.ravel()
    next_pos = np.tile(np.arange(1, size + 1), len(words))
    prev_pos = np.tile(np.arange(-1, size - 1) % size, len(words))
    starts = np.arange(len(words)) * size

    def update(positions: np.ndarray, ranks: np.ndarray | int) -> None:
        tree_offsets = 2 * starts
        nodes = size + positions
        min_keys = ranks * size + positions
        for _ in range(size.bit_length() - 1):
            indices = tree_offsets + nodes
            trees[indices] = min_keys
            min_keys = np.minimum(min_keys, trees[indices ^ 1])
            nodes >>= 1
        trees[tree_offsets + 1] = min_keys

    while len(starts := starts[trees[2 * starts + 1] < _NO_MERGE * size]):
        ranks, positions = np.divmod(trees[2 * starts + 1], size)
        left = prev_pos[starts + positions]
        removed = next_pos[starts + positions]
        right = next_pos[starts + removed]
        merged = table.results[ranks]
        symbols[starts + positions], symbols[starts + removed] = merged, _BLANK
        next_pos[starts + positions], prev_pos[starts + right] = right, positions
        update(removed, _NO_MERGE)
        update(positions, table.ranks(merged, symbols[starts + right]))
        update(left, table.ranks(symbols[starts + left], merged))


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge words given as base symbol ids and offsets, and return their token ids and offsets."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    _, heights = np.frexp(lengths)
    for height in np.unique(heights[lengths > 1]).tolist():
        word_indices = np.flatnonzero(heights == height)
        symbol_indices = concat_ranges(offsets[word_indices], lengths[word_indices])
        valid_mask = np.arange(1 << height) < lengths[word_indices, None]
        words = np.full(valid_mask.shape, _BLANK, np.int64)
        words[valid_mask] = symbols[symbol_indices]
        trees = _build_trees(words, table)
        if len(words) >= _VECTORISE_THRESHOLD:
            _merge_vectorised(words, trees, table)
        else:
            for word, tree in zip(words, trees):
                _merge_word(word, tree, table)
        symbols[symbol_indices] = words[valid_mask]
    token_indices = np.flatnonzero(symbols != _BLANK)
    return symbols[token_indices], np.searchsorted(token_indices, offsets)
