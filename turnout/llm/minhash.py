"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in
fewer than ``2 * chunks`` symbols must have a chunk with at most one mismatch. Each chunk is
therefore indexed once per possible mismatch position, so every such pair shares a bucket
(Norouzi, Punjani and Fleet, 2012; Li and König, 2010). Signatures within the Hamming radius form
candidate groups, within which matches are verified against the full shingle sets.
"""

import math
import string
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    col,
    explode,
    first,
    lit,
    posexplode,
    size,
    zip_with,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup, semi_join
from turnout.llm import shingles
from turnout.llm.batches import (
    Batches,
    add_columns,
    flatten_values,
    list_column,
    parent_indices,
)
from turnout.llm.tiles import SimilarityPredicate, link_within_groups
from turnout.operators.components import connected_components

_NORMALISATION_TABLE = shingles.build_normalisation_table(string.whitespace)
_MAX_SYMBOLS = 128
_BLOCK_DOCUMENTS = 512
_BLOCK_SHINGLES = 500_000
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of a signature: ``chunks`` integers, each packing ``symbols`` b-bit MinHashes."""

    chunks: int
    symbols: int

    @classmethod
    def for_threshold(cls, threshold: float, max_miss_rate: float) -> "SignatureLayout":
        """Return the most selective layout that meets ``max_miss_rate`` at ``threshold``."""
        for symbols in range(8, 1, -1):
            for chunks in range(1, _MAX_SYMBOLS // symbols + 1):
                if (layout := cls(chunks, symbols)).chance_beyond_radius(
                    threshold
                ) <= max_miss_rate:
                    return layout
        raise ValueError(f"A similarity of {threshold} is too low for a Hamming join")

    @property
    def bits(self) -> int:
        """Number of bits per symbol."""
        return 63 // self.symbols

    @property
    def radius(self) -> int:
        """Maximum Hamming distance, in symbols, that guarantees a shared bucket."""
        return 2 * self.chunks - 1

    def chance_beyond_radius(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        length = self.chunks * self.symbols
        return sum(
            math.comb(length, errors)
            * (1 - similarity) ** errors
            * similarity ** (length - errors)
            for errors in range(self.radius + 1, length + 1)
        )

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature as a row of chunks. Empty sets get all zeros."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = hashes.astype(np.uint32)
        starts = offsets[non_empty]
        factors = shingles.permutation_multipliers(self.chunks * self.symbols)
        minhashes = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors], 1
        )
        symbols = (
            shingles.mix64(minhashes.astype(np.uint64)) >> (64 - self.bits)
        ).astype(np.int64)
        shifted = symbols.reshape(-1, self.chunks, self.symbols) << np.array(
            self._shifts
        )
        signatures = np.zeros((len(offsets) - 1, self.chunks), np.int64)
        signatures[non_empty] = shifted.sum(axis=2)
        return signatures

    def bucket_keys(self, signatures: DataFrame) -> DataFrame:
        """Generate bucket keys by hashing each chunk with one symbol masked out at a time."""
        masks = array(
            *(
                lit(~((1 << self.bits) - 1 << shift)).cast("long")
                for shift in self._shifts
            )
        )
        chunks = signatures.select(
            "id", posexplode("signature").alias("place", "chunk")
        )
        variants = chunks.withColumn("mask", explode(masks))
        return variants.selectExpr("xxhash64(place, mask, chunk & mask) as group", "id")

    def within_radius(self) -> SimilarityPredicate:
        """Return a predicate matching signatures that differ in at most ``radius`` symbols."""
        # Adding ``low_mask`` carries into a symbol's high bit if any of its other bits is set.
        high_mask = sum(1 << shift + self.bits - 1 for shift in self._shifts)
        low_mask = (1 << self.symbols * self.bits) - 1 - high_mask

        def count_mismatches(a: Column, b: Column) -> Column:
            diff = a.bitwiseXOR(b)
            return bit_count(
                (diff.bitwiseAND(low_mask) + low_mask)
                .bitwiseOR(diff)
                .bitwiseAND(high_mask)
            )

        def match_pair(a: Column, b: Column) -> Column:
            distance = aggregate(
                zip_with(a, b, count_mismatches), lit(0), lambda acc, x: acc + x
            )
            return distance <= self.radius

        def match_blocks(left: pa.Array, right: pa.Array) -> np.ndarray:
            a, b = (
                side.flatten().to_numpy().reshape(-1, self.chunks)
                for side in (left, right)
            )
            distances = []
            for start in range(0, len(a), 16):
                diff = a[start : start + 16, None] ^ b
                mismatch_bits = ((diff & low_mask) + low_mask | diff) & high_mask
                distances.append(np.bitwise_count(mismatch_bits).sum(axis=2))
            return np.concatenate(distances) <= self.radius

        return SimilarityPredicate(match_pair, match_blocks)

    @property
    def _shifts(self) -> range:
        return range(0, self.symbols * self.bits, self.bits)


def _drop_singleton_keys(batches: Batches) -> Batches:
    """Drop rows with a unique key from sorted batches.

    The first and last rows of each batch are always kept, since a key may span batches.
    """
    for batch in filter(len, batches):
        keys = batch["group"].to_numpy()
        same_key = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
        yield batch.filter(same_key[1:] | same_key[:-1])


def hamming_neighbourhoods(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return ``id`` and ``group`` for each ``signature`` with a neighbour within the radius.

    Every pair within the radius shares a group, identified by its smallest id. The index is
    range-partitioned, which spreads a skewed bucket across as many tasks as needed.
    """
    keys = layout.bucket_keys(signatures)
    sorted_keys = keys.repartitionByRange("group", "id").sortWithinPartitions("group")
    members = materialise(
        sorted_keys.mapInArrow(_drop_singleton_keys, "group long, id long")
    )
    payloads = signatures.select(
        "id",
        col("signature").alias("payload"),
        lit(1 / _BLOCK_DOCUMENTS).alias("weight"),
    )
    edges = link_within_groups(members, payloads, layout.within_radius())
    return connected_components(edges).toDF("id", "group")


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = shingles.pad_to_width(
        *shingles.hash_words(texts, _NORMALISATION_TABLE), width
    )
    return shingles.deduplicate_hashes(*shingles.hash_shingles(*words, width))


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes for two blocks of sets via incidence matrix products."""
    sides = [flatten_values(left), flatten_values(right)]
    common = np.intersect1d(sides[0][0], sides[1][0])

    def iter_incidence_matrices(values: np.ndarray, offsets: np.ndarray):
        order = np.argsort(values)
        values = values[order]
        rows = parent_indices(offsets)[order]
        for start in range(0, len(common), _MATRIX_COLUMNS):
            chunk = common[start : start + _MATRIX_COLUMNS]
            span = slice(
                values.searchsorted(chunk[0]), values.searchsorted(chunk[-1], "right")
            )
            columns = chunk.searchsorted(values[span])
            matched = chunk[columns] == values[span]
            matrix = np.zeros((len(offsets) - 1, len(chunk)), np.float32)
            matrix[rows[span][matched], columns[matched]] = 1
            yield matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    for a, b in zip(
        iter_incidence_matrices(*sides[0]), iter_incidence_matrices(*sides[1])
    ):
        counts += (a @ b.T).astype(np.int64)
    return counts


def _jaccard_at_least(threshold: float) -> SimilarityPredicate:
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )

    def meets_threshold(intersection_size, total_size):
        return (denominator + numerator) * intersection_size >= numerator * total_size

    def match_pair(a: Column, b: Column) -> Column:
        intersection_size = size(array_intersect(a, b)).cast("long")
        return meets_threshold(intersection_size, size(a).cast("long") + size(b))

    def match_blocks(left: pa.Array, right: pa.Array) -> np.ndarray:
        a, b = (
            side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)
        )
        return meets_threshold(_intersection_sizes(left, right), a[:, None] + b)

    return SimilarityPredicate(match_pair, match_blocks)


def _with_sketches(texts: DataFrame, width: int, layout: SignatureLayout) -> DataFrame:
    def compute_sketches(column: pa.Array) -> list[pa.Array]:
        hashes, offsets = _shingle_sets(column, width)
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        signatures = layout.sign(hashes, offsets)
        return [
            pa.array(np.diff(offsets)),
            pa.array(digests, pa.binary()),
            list_column(signatures.ravel(), np.arange(len(offsets)) * layout.chunks),
        ]

    sketch_schema = "n_shingles long, digest binary, signature array<long>"
    return add_columns(texts, "text", compute_sketches, sketch_schema)


def _with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def compute_payloads(column: pa.Array) -> list[pa.Array]:
        hashes, offsets = _shingle_sets(column, width)
        weights = np.maximum(np.diff(offsets) / _BLOCK_SHINGLES, 1 / _BLOCK_DOCUMENTS)
        return [list_column(hashes.view(np.int64), offsets), pa.array(weights)]

    return add_columns(
        texts, "text", compute_payloads, "payload array<long>, weight double"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is split on ASCII whitespace, with A-Z lower-cased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. The smallest id in each connected
    component becomes the component id, and that document is kept. A pair exactly at the threshold
    falls outside the Hamming radius with probability at most ``max_miss_rate``; more similar pairs
    are missed far less often. There are no false positives.

    A text with fewer than ``shingle_words`` words yields one shingle. A text that is null or has no
    words yields none and is never linked. Rows sharing an id are treated as one document with the
    links of all its texts. Rows with a null id are kept and have no component. Other columns are
    ignored.
    """
    layout = SignatureLayout.for_threshold(threshold, max_miss_rate)
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketches = materialise(_with_sketches(texts, shingle_words, layout))

    # Link documents with identical shingle sets directly, and index only the smallest id of each.
    valid_sketches = sketches.filter("id is not null and n_shingles > 0")
    representatives = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("id"), first("signature").alias("signature")
    )
    representatives = materialise(representatives)
    exact_edges = join_lookup(
        valid_sketches, representatives.selectExpr("digest", "id as a"), ["digest"]
    )
    exact_edges = exact_edges.selectExpr("a", "id as b").filter("a <> b")

    candidates = hamming_neighbourhoods(representatives, layout)
    shingle_sets = materialise(
        _with_shingle_sets(semi_join(texts, candidates, ["id"]), shingle_words)
    )
    fuzzy_edges = link_within_groups(
        candidates, shingle_sets, _jaccard_at_least(threshold)
    )
    components = connected_components(fuzzy_edges.unionByName(exact_edges)).toDF(
        "id", "component"
    )
    return join_lookup(sketches, components, ["id"]).selectExpr(
        "id as doc_id",
        "n_shingles",
        "coalesce(component, id) as component_id",
        "coalesce(component, id) <=> id as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    return docs.join(
        materialise(clusters.filter("not kept").select("doc_id")), "doc_id", "left_anti"
    )
