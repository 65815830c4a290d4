"""64-bit hashing of the words and word shingles in a batch of texts."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from turnout.llm.batches import flatten_bytes, sizes_to_offsets, concat_ranges

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def build_normalisation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase
    return bytes.maketrans(source.encode(), target.ljust(len(source)).encode())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes the 32-bit integers."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) >> 32
    ).astype(np.uint32) | 1


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including the end, as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Normalise the texts, split on spaces, and return the word hashes and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
        offsets,
        ord(" "),
    )
    bounds = np.flatnonzero(np.diff(data == ord(" "))) + 1
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]

    windows64 = uint64_windows(data)
    hashes = lengths.astype(np.uint64)
    pending = np.arange(len(starts))
    for consumed in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - consumed
        chunk = (
            windows64[starts[pending] + consumed]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] * GOLDEN_GAMMA + chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of all ``width``-word shingles, in text order."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    hashes = word_hashes
    for shift in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(word_hashes)]
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return mix64(hashes[concat_ranges(offsets[:-1], counts)]), sizes_to_offsets(counts)


def pad_to_width(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad non-empty word sequences shorter than ``width`` so each yields one shingle."""
    counts = np.diff(offsets)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    return np.insert(word_hashes, np.repeat(offsets[1:], padding), 0), sizes_to_offsets(
        counts + padding
    )


def deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, with the updated offsets."""
    hashes = hashes.copy()
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
