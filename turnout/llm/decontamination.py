"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size, and for each partition, documents are split into windows the size of
its largest item. This converts the containment threshold into a per-partition Jaccard threshold,
which determines the signature length (based on LSH Ensemble; Zhu, Nargesian, Pu and Miller, 2016).
An item that shares a MinHash with a window is verified against the whole document's shingles.

Items that are too short for word shingles, or written without spaces, use exact phrase matching.
"""

import logging
import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, pmod, xxhash64

from turnout.cluster import filesystem
from turnout.cluster.scratch import materialise, create_scratch_folder
from turnout.cluster.skew import join_lookup, repartition_full_parallelism
from turnout.llm import shingles
from turnout.llm.batches import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_batches,
)
from turnout.llm.phrases import UNSPACED_SCRIPT_PATTERN, PhraseIndex
from turnout.sources.tables import empty_table

_NORMALISATION_TABLE = shingles.build_normalisation_table(
    string.whitespace + string.punctuation
)
_MIN_WINDOW = 8
_FILTER_SLOTS_PER_KEY = 32
_MAX_FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class ContainmentRule:
    """Match rule: a document must contain at least ``threshold`` of an item's distinct shingles.

    Text is lower-cased and tokenised on ASCII whitespace and punctuation. ``miss`` is the false
    negative rate for a match exactly at the threshold; it is far lower for a fully contained item.

    Items with fewer words than a shingle, or that start or end in a script without spaces, are
    matched as exact phrases. Phrases under ``min_chars`` characters (those of such scripts count
    twice) are skipped, because an answer like "yes" would flag clean documents.
    """

    shingle_words: int = 5
    threshold: float = 0.5
    miss: float = 1e-6
    min_chars: int = 10

    def shingles_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes, in text order, and the offsets of each text."""
        words = shingles.hash_words(pc.utf8_lower(texts), _NORMALISATION_TABLE)
        return shingles.hash_shingles(*words, self.shingle_words)

    def hashes_needed(self, min_size: int, window: int) -> int:
        """Return the signature length required for items with at least ``min_size`` shingles.

        Each shared shingle has the minimum hash in the union of the item and its window with
        probability at least 1 / (size + window), regardless of its position in the document.
        """
        jaccard = self.threshold * min_size / (min_size + window)
        return math.ceil(math.log(self.miss) / math.log1p(-jaccard))


def _normalise_texts(texts: pa.Array) -> list[str]:
    """Lower-case and tokenise each text, then join its words with single spaces."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [
        b" ".join(text.translate(_NORMALISATION_TABLE).split()).decode()
        for text in lowered
    ]


class _SizePartition:
    """MinHash index of similarly sized items, each with at most ``window`` shingles."""

    def __init__(
        self,
        members: np.ndarray,
        hashes: np.ndarray,
        offsets: np.ndarray,
        rule: ContainmentRule,
    ):
        sizes = np.diff(offsets)[members]
        self.window = max(int(sizes.max()), _MIN_WINDOW)
        self.factors = shingles.permutation_multipliers(
            rule.hashes_needed(int(sizes.min()), self.window)
        )
        values = hashes[concat_ranges(offsets[members], sizes)].astype(np.uint32)
        starts = sizes_to_offsets(sizes)
        minhashes = np.stack(
            [np.minimum.reduceat(values * f, starts[:-1]) for f in self.factors]
        )
        keys = (np.arange(len(self.factors))[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = members[order % len(members)].astype(np.int32)
        # Prefilter on the keys' low bits so that most lookups skip the binary search.
        n_slots = min(
            1 << (_FILTER_SLOTS_PER_KEY * len(keys)).bit_length(), _MAX_FILTER_SLOTS
        )
        self.seen = np.zeros(n_slots, bool)
        self.seen[minhashes & n_slots - 1] = True

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the document-item pairs that share a MinHash, packed as document << 32 | item."""
        n_windows = -(-np.diff(offsets) // self.window)
        docs = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = (
            offsets[docs]
            + concat_ranges(np.zeros_like(n_windows), n_windows) * self.window
        )
        windows = hashes[
            np.minimum(starts + np.arange(self.window)[:, None], offsets[docs + 1] - 1)
        ]
        minhashes = np.stack(
            [(windows * factor).min(axis=0) for factor in self.factors]
        )
        hash_idx, window_idx = np.nonzero(self.seen[minhashes & len(self.seen) - 1])
        keys = hash_idx << 32 | minhashes[hash_idx, window_idx]
        first_hit = self.keys.searchsorted(keys)
        n_hits = self.keys.searchsorted(keys, "right") - first_hit
        # Repeated passages hit the same buckets, so deduplicate by document and bucket.
        _, unique_idx = np.unique(
            np.where(n_hits > 0, docs[window_idx] << 32 | first_hit, -1),
            return_index=True,
        )
        items = self.items[concat_ranges(first_hit[unique_idx], n_hits[unique_idx])]
        return np.unique(
            np.repeat(docs[window_idx[unique_idx]], n_hits[unique_idx]) << 32 | items
        )


class _ItemIndex:
    """Index over one size-bounded shard of a benchmark, for searching batches of documents."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self.rule = rule
        self.ids = items["item_id"].combine_chunks()
        self.sets, self.offsets = shingles.deduplicate_hashes(
            *rule.shingles_of(items["text"].combine_chunks())
        )
        _, size_classes = np.frexp(np.diff(self.offsets))
        self.partitions = [
            _SizePartition(
                np.flatnonzero(size_classes == size_class),
                self.sets,
                self.offsets,
                rule,
            )
            for size_class in np.unique(size_classes[size_classes > 0])
        ]
        phrases, self.too_short = {}, 0
        for item_idx, text in enumerate(
            _normalise_texts(items["text"].combine_chunks())
        ):
            if size_classes[item_idx] and not UNSPACED_SCRIPT_PATTERN.search(
                text[0] + text[-1]
            ):
                continue
            if (
                text
                and len(text) + len(UNSPACED_SCRIPT_PATTERN.findall(text))
                >= rule.min_chars
            ):
                phrases[item_idx] = text
            elif not size_classes[item_idx]:
                self.too_short += 1
        self.phrases = PhraseIndex(phrases) if phrases else None

    def search(self, batches: Batches) -> Batches:
        """Yield the ``doc_id``, ``item_id`` and ``containment`` of all verified matches."""
        for batch in slice_batches(batches, "text"):
            for docs, items, scores in self._compare(batch["text"]):
                columns = [batch["doc_id"].take(docs), self.ids.take(items), scores]
                matches = pa.record_batch(columns, ["doc_id", "item_id", "containment"])
                yield matches.filter(scores >= self.rule.threshold)

    def _compare(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        hashes, offsets = self.rule.shingles_of(texts)
        hashes32 = hashes.astype(np.uint32)
        for partition in self.partitions:
            docs, items = np.divmod(partition.candidates(hashes32, offsets), 1 << 32)
            scores = np.empty(len(docs))
            for start, stop in pairwise(find_run_offsets(docs)):
                doc_hashes = hashes[offsets[docs[start]] : offsets[docs[start] + 1]]
                scores[start:stop] = self._containment(
                    items[start:stop], np.sort(doc_hashes)
                )
            yield docs, items, scores
        if self.phrases and (
            phrase_matches := list(self.phrases.find(_normalise_texts(texts)))
        ):
            yield *np.array(phrase_matches).T, np.ones(len(phrase_matches))

    def _containment(self, items: np.ndarray, doc_hashes: np.ndarray) -> np.ndarray:
        sizes = self.offsets[items + 1] - self.offsets[items]
        item_hashes = self.sets[concat_ranges(self.offsets[items], sizes)]
        is_present = (
            doc_hashes.take(doc_hashes.searchsorted(item_hashes), mode="clip")
            == item_hashes
        )
        return (
            np.add.reduceat(is_present, sizes_to_offsets(sizes)[:-1], dtype=np.int64)
            / sizes
        )


def _write_index_shards(
    items: DataFrame, n_shards: int, rule: ContainmentRule
) -> DataFrame:
    """Write the index shards on executors and return each one's ``uri`` and ``too_short`` count."""
    spark = items.sparkSession
    folder = filesystem.arrow_uri(spark, create_scratch_folder(spark, "items"))

    def write_shard(shard: pa.Table) -> pa.Table:
        index = _ItemIndex(shard, rule)
        uri = f"{folder}/{uuid.uuid4().hex}"
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(path, compression=None) as file:
            file.write(cloudpickle.dumps(index))
        return pa.table({"uri": [uri], "too_short": [index.too_short]})

    sharded = items.distinct().withColumn(
        "share", pmod(xxhash64("item_id", "text"), n_shards)
    )
    grouped = repartition_full_parallelism(sharded, ["share"]).groupBy("share")
    return grouped.applyInArrow(write_shard, "uri string, too_short long")


def _search_index_shard(batches: Batches, uri: str) -> Batches:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        index = cloudpickle.loads(file.read())
    yield from index.search(batches)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each item found in a document.

    Executors write the item index to the shared folder, and documents are never shuffled. An index
    larger than ``index_bytes`` is split into shards of that size, with one document scan per shard.

    Null texts, texts without words and rows with a null ``doc_id`` never match. Rows with the same
    id produce one result, with the highest containment. Other columns are ignored. The number of
    items skipped for being too short is logged as a warning.
    """
    texts = docs.filter("doc_id is not null").selectExpr(
        "doc_id", "make_valid_utf8(text) as text"
    )
    items = items.filter("text is not null").selectExpr(
        "item_id", "make_valid_utf8(text) as text"
    )
    schema = (
        texts.select("doc_id")
        .schema.add(items.schema["item_id"])
        .add("containment", "double")
    )

    # Estimate the index size: 12 bytes per MinHash, plus 8 per word (at least two bytes of text).
    signature_bytes = 12 * rule.hashes_needed(_MIN_WINDOW // 2, _MIN_WINDOW)
    total_bytes = items.agg(
        F.sum(octet_length("text").cast("long") * 4 + signature_bytes)
    ).first()[0]
    n_shards = max(math.ceil((total_bytes or 0) / index_bytes), 1)
    shards = _write_index_shards(items, n_shards, rule).collect()
    if n_too_short := sum(shard.too_short for shard in shards):
        logging.getLogger(__name__).warning(
            "%d benchmark items under %d characters were not sought",
            n_too_short,
            rule.min_chars,
        )
    shard_matches = [] if shards else [empty_table(docs.sparkSession, schema)]
    for shard in shards:
        search = partial(_search_index_shard, uri=shard.uri)
        shard_matches.append(materialise(texts.mapInArrow(search, schema.toNullable())))
    matches = reduce(DataFrame.unionByName, shard_matches).groupBy("doc_id", "item_id")
    return matches.agg(F.max("containment").alias("containment"))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and max ``containment`` per row."""
    matches = find_benchmark_matches(docs, items, rule).groupBy("doc_id")
    stats = matches.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return join_lookup(docs.select("doc_id"), stats, ["doc_id"]).selectExpr(
        "doc_id",
        "n_items is not null as contaminated",
        "coalesce(n_items, 0) as n_items",
        "coalesce(containment, 0) as containment",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return docs.join(
        find_benchmark_matches(docs, items, rule).select("doc_id"),
        "doc_id",
        "left_anti",
    )
