"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The library only normalises and pre-tokenizes words outside Latin-1, so that its own Unicode tables
apply. Merges are applied by ``merge_tree``, and decoding is an Arrow lookup and join.
All three jobs work row by row without a shuffle: ids may be null or duplicated, a null text or list
is treated as empty, and other columns pass through unless an output column has the same name.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact
from tokenizers import Tokenizer

from turnout.llm.batches import (
    add_columns,
    binary_column,
    flatten_values,
    list_column,
    sizes_to_offsets,
)
from turnout.llm.merge_tree import MergeTable, merge_words
from turnout.llm.vocabulary import CachedWordEncoder, bytes_to_unicode, read_tokenizer

# After pre-tokenization, each special token is a single code point above the byte range.
_FIRST_SPECIAL = 256


class _PreTokenizer:
    """Normalises a word and splits it into pieces that BPE processes independently.

    A piece has one character per byte. Latin-1 is stable across Unicode versions, so Latin-1 words
    take a regex fast path if it splits a probe string the same way as the library.
    """

    def __init__(self, tokenizer_json: str, specials: list[str]):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.to_bytes = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        self.marks = {
            text: chr(_FIRST_SPECIAL + idx) for idx, text in enumerate(specials)
        }
        pattern = (
            "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)"
        )
        self.at_specials = re.compile(f"({pattern})").split
        self.is_unusual = re.compile(f"[^\\x00-\\xff]|{pattern}").search

        steps = json.loads(tokenizer_json)["pre_tokenizer"].get("pretokenizers", [{}])
        self.find_pieces = regex.compile(
            steps[0].get("pattern", {}).get("Regex", "(?!)")
        ).findall
        self.normalised = [self.normalise(chr(code_point)) for code_point in range(256)]
        probe = "".join(f"A{c}b {c}{c}1{c}.{c}'{c}" for c in map(chr, range(256)))
        self.pattern_suffices = self._by_pattern(probe) == self._by_library(probe)

    def pieces(self, word: bytes) -> list[str]:
        """Pre-tokenize a word into pieces."""
        text = word.decode(errors="replace")
        if self.pattern_suffices and not self.is_unusual(text):
            return self._by_pattern(text)
        return [
            piece for part in self.at_specials(text) for piece in self._by_library(part)
        ]

    def _by_pattern(self, text: str) -> list[str]:
        pieces = self.find_pieces(text.translate(self.normalised))
        return [piece.encode().decode("latin-1") for piece in pieces]

    def _by_library(self, text: str) -> list[str]:
        if text in self.marks:
            return [self.marks[text]]
        pieces = self.pre_tokenize(self.normalise(text))
        return [piece.translate(self.to_bytes) for piece, _ in pieces]


class Codec:
    """Batch tokenizer that is serialised as its JSON definition and builds its tables lazily."""

    def __init__(self, path: str):
        self.definition = read_tokenizer(path)
        spec = json.loads(self.definition)
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.decoder = spec["decoder"] and spec["decoder"]["type"]
        if self.decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {self.decoder} of {path} is not supported")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as token ids and offsets. Special tokens are recognised, not added."""
        return self._memo.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token id sequences to text, keeping special tokens and skipping unknown ids."""
        valid = np.flatnonzero((ids >= 0) & (ids < len(self._spellings)))
        tokens = list_column(
            self._spellings.take(ids[valid]), np.searchsorted(valid, offsets)
        )
        if self.decoder is None:
            return pc.binary_join(tokens, " ")
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def _model(self) -> dict:
        return json.loads(self.definition)["model"]

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(self._encode_words, list(self.specials))

    @cached_property
    def _merges(self) -> MergeTable:
        ids = self._model["vocab"]
        merges = self._model["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return MergeTable(
            {(ids[left], ids[right]): ids[left + right] for left, right in pairs}
        )

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Lookup table of each byte's token id inside a word (row 0) and at its end (row 1)."""
        ids = self._model["vocab"]
        suffix = self._model["end_of_word_suffix"] or ""
        symbols = np.zeros((2, _FIRST_SPECIAL + len(self.specials)), np.int64)
        for byte, character in enumerate(bytes_to_unicode()):
            symbols[:, byte] = ids[character], ids[character + suffix]
        symbols[:, _FIRST_SPECIAL:] = list(self.specials.values())
        return symbols

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to its decoded text or bytes."""
        tokens = {
            idx: text for text, idx in (self._model["vocab"] | self.specials).items()
        }
        tokens_by_id = [tokens[idx] for idx in range(len(tokens))]
        if self.decoder is None:
            return pa.array(tokens_by_id)
        to_byte = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        return pa.array(
            (
                text.encode()
                if text in self.specials
                else text.translate(to_byte).encode("latin-1")
            )
            for text in tokens_by_id
        )

    @cached_property
    def _splitter(self) -> _PreTokenizer:
        return _PreTokenizer(self.definition, list(self.specials))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        splits = [*map(self._splitter.pieces, words)]
        pieces = [piece for word_pieces in splits for piece in word_pieces]
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        offsets = sizes_to_offsets([*map(len, pieces)])
        symbols = self._symbols[0, code_points]
        end_indices = offsets[1:] - 1
        symbols[end_indices] = self._symbols[1, code_points[end_indices]]
        ids, offsets = merge_words(symbols, offsets, self._merges)
        packed = binary_column(
            ids.astype("<u4"), offsets[sizes_to_offsets([*map(len, splits)])]
        )
        return packed.to_numpy(zero_copy_only=False).tolist()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, an array of integers."""
    codec = Codec(tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = codec.encode(texts)
        return [list_column(ids.astype(np.int32), offsets)]

    return add_columns(docs, "text", encode_batch, "token_ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``token_ids`` with the ``decoded`` text. Null and unknown ids are skipped."""
    codec = Codec(tokenizer_path)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(*flatten_values(ids))]

    compacted = encoded.withColumn("token_ids", array_compact("token_ids"))
    return add_columns(compacted, "token_ids", decode_batch, "decoded string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass: ``text`` becomes ``n_tokens``, ``packed_ids``, ``decoded``.

    The ids are packed as little-endian unsigned 32-bit integers, the training shard format.
    """
    codec = Codec(tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = codec.encode(texts)
        return [
            pa.array(np.diff(offsets)),
            binary_column(ids, offsets),
            codec.decode(ids, offsets),
        ]

    return add_columns(
        docs,
        "text",
        round_trip_batch,
        "n_tokens long, packed_ids binary, decoded string",
    )
