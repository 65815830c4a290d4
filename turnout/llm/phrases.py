"""Exact multi-phrase matching, with support for scripts written without spaces.

Each phrase is indexed by its anchor: the byte n-gram in it that is rarest across all phrases. Only
texts containing that anchor are searched for the full phrase.
"""

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from turnout.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from turnout.llm.shingles import uint64_windows

# Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese, with their punctuation.
UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]"
)


def _splits_word(text: str, pos: int) -> bool:
    adjacent = text[max(pos - 1, 0) : pos + 1]
    return (
        len(adjacent) == 2
        and adjacent.isalnum()
        and not UNSPACED_SCRIPT_PATTERN.search(adjacent)
    )


def _contains_phrase(text: str, phrase: str) -> bool:
    start = -1
    while (start := text.find(phrase, start + 1)) >= 0:
        if not (_splits_word(text, start) or _splits_word(text, start + len(phrase))):
            return True
    return False


class PhraseIndex:
    """Inverted index of phrases and their ids. Requires at least one phrase; none may be empty."""

    def __init__(self, phrases: Mapping[int, str]):
        data, offsets = flatten_bytes(pa.array(phrases.values(), pa.large_string()))
        width = min(int(np.diff(offsets).min()), 8)
        self.mask = np.uint64((1 << 8 * width) - 1)
        counts = np.diff(offsets) - width + 1
        ngrams = uint64_windows(data)[concat_ranges(offsets[:-1], counts)] & self.mask
        _, inverse, frequencies = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        starts = sizes_to_offsets(counts)
        rarest = ngrams[
            np.lexsort((frequencies[inverse], parent_indices(starts)))[starts[:-1]]
        ]
        self.anchors, buckets = np.unique(rarest, return_inverse=True)
        self.filed = [[] for _ in self.anchors]
        for bucket, entry in zip(buckets, phrases.items()):
            self.filed[bucket].append(entry)

    def find(self, texts: list[str]) -> Iterator[tuple[int, int]]:
        """Yield ``(text_index, phrase_id)`` for each phrase found in a text on word boundaries."""
        data, offsets = flatten_bytes(pa.array(texts, pa.large_string()))
        ngrams = uint64_windows(data)[:-1] & self.mask
        buckets = self.anchors.searchsorted(ngrams)
        positions = np.flatnonzero(self.anchors.take(buckets, mode="clip") == ngrams)
        text_indices = offsets.searchsorted(positions, "right") - 1
        for text_index, bucket in zip(
            *np.divmod(np.unique(text_indices << 32 | buckets[positions]), 1 << 32)
        ):
            for phrase_id, phrase in self.filed[bucket]:
                if _contains_phrase(texts[text_index], phrase):
                    yield text_index, phrase_id
