"""Load byte-level BPE tokenizer files and encode text with a per-task word cache."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from turnout.llm.batches import binary_column, flatten_bytes

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MEMO_BYTES = 48 << 20
_ENTRY_BYTES = 120


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read and validate the JSON of a plain byte-level BPE tokenizer.

    The file only needs to exist on the submitting machine.
    """
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        or any(len(token["content"].split()) != 1 for token in spec["added_tokens"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def bytes_to_unicode() -> list[str]:
    """Map printable non-space bytes to themselves, and the rest to code points from U+0100."""
    unused = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(unused))
        for b in range(256)
    ]


class CachedWordEncoder:
    """Encode text word by word, using a size-bounded cache.

    A word starts at the last ASCII whitespace before a visible character. No token spans this
    boundary, and the two sides tokenize independently, unless a special token follows.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], list[bytes]],
        special_tokens: list[str],
    ):
        self.encode_words = encode_words
        self.known: dict[bytes, bytes] = {}
        self.size = 0
        self.is_space = np.isin(np.arange(256), list(string.whitespace.encode()))
        unsafe = [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in special_tokens),
        ]
        self.is_visible = (np.arange(256) > ord(" ")) & ~np.isin(np.arange(256), unsafe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded words as a flat uint32 array, and each text's offsets into it."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary[candidates] = (
            self.is_space[data[candidates]] & self.is_visible[data[candidates + 1]]
        )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_column(data, word_offsets).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        values, ends = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return values.view("<u4"), ends[np.searchsorted(word_offsets, offsets)] // 4

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self.known
        if misses := [word for word in words if word not in cache]:
            new_entries = dict(zip(misses, self.encode_words(misses), strict=True))
            cache.update(new_entries)
            self.size += _estimate_cache_bytes(new_entries)
        encoded = [cache[word] for word in words]
        if self.size > _MEMO_BYTES:
            self.known = dict(zip(words, encoded))
            self.size = _estimate_cache_bytes(self.known)
        return encoded


def _estimate_cache_bytes(entries: dict[bytes, bytes]) -> int:
    return (
        _ENTRY_BYTES * len(entries)
        + sum(map(len, entries))
        + sum(map(len, entries.values()))
    )
