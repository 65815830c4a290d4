"""Exact token counts for documents of any size, by encoding overlapping chunks and merging them.

A large document is split into chunks that are encoded across the cluster. Tokens near a split can
be wrong, but the encodings resynchronise at a *stable* boundary: one where the pre-tokenizer
pattern separates two characters regardless of context. Each chunk counts tokens from the first
stable boundary in its own byte range to the first in the next range. Adjacent chunks are merged if
they agree on that offset; otherwise the left one is re-encoded with a wider overlap.
"""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup, repartition_full_parallelism
from turnout.llm.batches import Batches, binary_column, sizes_to_offsets, slice_batches
from turnout.llm.vocabulary import CachedWordEncoder, read_tokenizer

_DOCUMENT_KEY = ["doc_id", "text_hash", "n_bytes"]
_WIDENING_FACTOR = 8
_MAX_CHAR_BYTES = 4
_MAX_TEXT_BYTES = 1 << 31


class ChunkEncoder:
    """Finds token offsets and stable boundaries. The tokenizer is loaded lazily on first use."""

    def __init__(self, path: str):
        self.definition = read_tokenizer(path)
        spec = json.loads(self.definition)
        if spec["normalizer"] or not spec["pre_tokenizer"].get("use_regex"):
            raise ValueError(
                f"{path} must split unnormalised text by the byte-level pattern"
            )
        self.specials = [token["content"] for token in spec["added_tokens"]]
        max_special_bytes = max(
            (len(special.encode()) for special in self.specials), default=0
        )
        # A character or special token truncated by a split cannot extend past this margin.
        self.margin = 2 * _MAX_CHAR_BYTES + max_special_bytes

    def measure(self, batches: Batches) -> Batches:
        """Yield each chunk's ``head`` and ``tail`` boundaries and the token count between them.

        ``tail`` is null if the overlap has no stable boundary. A chunk with none in its own byte
        range is dropped, so an earlier chunk must extend to cover it.
        """
        for batch in slice_batches(batches, "data"):
            lengths, offsets = self._memo.encode(batch["data"])
            n_bytes, start, stop = (
                batch[name].to_numpy() for name in ("n_bytes", "start", "stop")
            )
            head = start.copy()
            tail = n_bytes.copy()
            n_tokens = np.diff(offsets)
            for row in np.flatnonzero((start > 0) | (stop < n_bytes)):
                data_start = max(start[row] - self.margin, 0)
                bounds = data_start + sizes_to_offsets(
                    lengths[offsets[row] : offsets[row + 1]]
                )
                data = batch["data"][row].as_py()
                head_index, head[row] = self._next_stable(
                    data, bounds, start[row], n_bytes[row]
                )
                tail_index, tail[row] = self._next_stable(
                    data, bounds, stop[row], n_bytes[row]
                )
                n_tokens[row] = tail_index - head_index
            results = {
                "head": head,
                "tail": pa.array(tail, mask=tail < 0),
                "n_tokens": n_tokens,
            }
            chunks = pa.record_batch(
                {name: batch[name] for name in (*_DOCUMENT_KEY, "start")} | results
            )
            yield chunks.filter((start == 0) | (head >= 0) & (head < stop))

    def _next_stable(
        self, data: bytes, bounds: np.ndarray, offset: int, n_bytes: int
    ) -> tuple[int, int]:
        """Return the index and offset of the first stable boundary >= ``offset``, or (-1, -1)."""
        safe_end = n_bytes if bounds[-1] == n_bytes else bounds[-1] - self.margin
        for index in range(
            bounds.searchsorted(offset), bounds.searchsorted(safe_end, "right")
        ):
            boundary = bounds[index]
            if boundary in (0, n_bytes) or self._always_splits(
                data, boundary - bounds[0]
            ):
                return index, boundary
        return -1, -1

    def _always_splits(self, data: bytes, offset: int) -> bool:
        """Return whether the pre-tokenizer splits at ``offset`` regardless of context.

        The pattern matches runs of one character class and has no lookbehind. Only whitespace and
        apostrophes can merge with or depend on the text that follows.
        """
        if data[offset] & 0xC0 == 0x80:
            return False
        prev_char = data[max(offset - _MAX_CHAR_BYTES, 0) : offset].decode(
            errors="replace"
        )[-1]
        next_char = data[offset : offset + _MAX_CHAR_BYTES].decode(errors="replace")[0]
        if prev_char.isspace() or prev_char == "'":
            return False
        return (
            len(self._library.pre_tokenizer.pre_tokenize_str(prev_char + next_char))
            == 2
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self._library.get_vocab()
        lengths = np.zeros(max(vocab.values()) + 1, "<u4")
        lengths[[*vocab.values()]] = [
            len(t.encode() if t in self.specials else t) for t in vocab
        ]
        return lengths

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(self._token_lengths, self.specials)

    def _token_lengths(self, words: list[bytes]) -> list[bytes]:
        encode = self._library.encode
        encoded = [
            encode(_decode_preserving_offsets(word), add_special_tokens=False).ids
            for word in words
        ]
        lengths = self._token_bytes[[token_id for ids in encoded for token_id in ids]]
        packed = binary_column(lengths, sizes_to_offsets([*map(len, encoded)]))
        return packed.to_numpy(zero_copy_only=False).tolist()


def _decode_preserving_offsets(data: bytes) -> str:
    """Decode UTF-8, replacing each byte of a truncated character with ``?`` to preserve offsets."""
    return data.decode(errors="surrogateescape").encode(errors="replace").decode()


def _split_into_chunks(
    texts: DataFrame, chunk_bytes: int, margin: int, overlap: int
) -> DataFrame:
    """Extract a chunk of ``data`` at each offset in ``starts`` and repartition the chunks."""

    def build_chunk(start: Column) -> Column:
        data_start = greatest(start - margin, lit(0))
        stop = least(start + chunk_bytes, "n_bytes")
        size = least(stop + margin + overlap, "n_bytes") - data_start
        data = substring("data", (data_start + 1).cast("int"), size.cast("int"))
        return struct(start.alias("start"), stop.alias("stop"), data.alias("data"))

    chunks = texts.select(*_DOCUMENT_KEY, inline(transform("starts", build_chunk)))
    return repartition_full_parallelism(chunks, [*_DOCUMENT_KEY, "start"])


def _flag_aligned_chunks(chunks: DataFrame) -> DataFrame:
    """Flag chunks that end at the next chunk's ``head`` or at the end of the document."""
    next_head = lead("head").over(Window.partitionBy(*_DOCUMENT_KEY).orderBy("start"))
    is_aligned = col("tail").eqNullSafe(coalesce(next_head, "n_bytes"))
    return chunks.distinct().withColumn("aligned", is_aligned)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 1 << 15, overlap: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, as if it were encoded whole.

    Special tokens in a text count as one token each, and none are added. The chunk size and initial
    overlap, in bytes, do not affect the result; texts that fit in one chunk are not shuffled.

    Null text is treated as empty. Rows with the same id (including null) and the same text are
    deduplicated. Other columns are ignored.
    """
    if chunk_bytes < 1 or overlap < 1:
        raise ValueError("Chunks and overlaps need at least one byte")
    encoder = ChunkEncoder(tokenizer_path)
    texts = docs.selectExpr(
        "doc_id", "cast(coalesce(text, '') as binary) as data"
    ).selectExpr(
        "doc_id",
        "xxhash64(data) as text_hash",
        "cast(length(data) as long) as n_bytes",
        "data",
    )

    def measure_chunks(chunks: DataFrame) -> DataFrame:
        schema = chunks.selectExpr(
            *_DOCUMENT_KEY, "start", "0L head", "0L tail", "0L n_tokens"
        ).schema
        return chunks.mapInArrow(encoder.measure, schema.toNullable())

    is_large = col("n_bytes") > chunk_bytes
    small_docs = texts.filter(~is_large).selectExpr(
        *_DOCUMENT_KEY, "0L as start", "n_bytes as stop", "data"
    )
    starts = sequence(lit(0), col("n_bytes") - 1, lit(chunk_bytes))
    large_doc_chunks = _split_into_chunks(
        texts.filter(is_large).withColumn("starts", starts),
        chunk_bytes,
        encoder.margin,
        overlap,
    )
    chunks = materialise(
        _flag_aligned_chunks(measure_chunks(small_docs.unionByName(large_doc_chunks)))
    )

    while not (misaligned := chunks.filter("not aligned")).isEmpty():
        if overlap > _MAX_TEXT_BYTES:
            raise ValueError(
                f"The boundaries of {tokenizer_path} depend on distant text"
            )
        overlap *= _WIDENING_FACTOR
        retry_starts = misaligned.groupBy(*_DOCUMENT_KEY).agg(
            collect_list("start").alias("starts")
        )
        retry_docs = join_lookup(
            texts.filter(is_large), retry_starts, _DOCUMENT_KEY, "inner"
        )
        retried = measure_chunks(
            _split_into_chunks(retry_docs, chunk_bytes, encoder.margin, overlap)
        )
        chunks = materialise(
            _flag_aligned_chunks(
                chunks.filter("aligned").drop("aligned").unionByName(retried)
            )
        )

    token_counts = chunks.groupBy(*_DOCUMENT_KEY).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    return token_counts.drop("text_hash")
