"""Language identification using multinomial naive Bayes over hashed character n-grams.

Executors count the n-grams of all labelled texts and Spark sums the counts. The model is a single
matrix of log probabilities, of shape (languages, hash buckets), regardless of corpus size. It is
broadcast and multiplied by the sparse count matrix of each batch of texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from turnout.llm.batches import (
    Batches,
    add_columns,
    sizes_to_offsets,
    find_run_offsets,
    slice_batches,
)
from turnout.llm.shingles import build_normalisation_table

UNDETERMINED = "und"

# Limits the data that is collected and broadcast; each language takes half a megabyte.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_STRETCH_CHARACTERS = 1 << 20
_NORMALISATION_TABLE = build_normalisation_table(
    string.whitespace + string.punctuation + string.digits
)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and per-bucket log likelihoods, with one row per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def with_unknown(self, prior: float = 0.01) -> "LanguageModel":
        """Add an ``und`` class with the given prior, for languages not seen in training.

        Unseen n-grams hash evenly across buckets, so this class has a uniform likelihood. It
        detects unseen scripts, but rarely a language closely related to one seen in training.
        """
        uniform = np.full((1, _BUCKETS), -np.log(_BUCKETS), np.float32)
        return LanguageModel(
            [*self.languages, UNDETERMINED],
            np.append(self.log_priors + np.log1p(-prior), np.log(prior)),
            np.vstack([self.log_likelihoods, uniform]),
        )


def _count_cells(text: str, row_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, bucket) cells and their n-gram counts.

    ``row_keys`` identifies the matrix row for each n-gram start position.
    """
    # Map spaces to 0 so that all-space n-grams hash to bucket 0.
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32) ^ ord(" ")
    cells = np.empty((_MAX_NGRAM_LENGTH, len(row_keys)), np.uint32)
    hashes = np.zeros(len(row_keys), np.uint32)
    for step in range(_MAX_NGRAM_LENGTH):
        multiplier = np.uint32(0x9E3779B1 + 0x01000192 * step)
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[step : step + len(row_keys)]
        ) * multiplier
        cells[step] = row_keys | (hashes >> (32 - _BUCKET_BITS))
    cells = cells.ravel()
    cells.sort()
    offsets = find_run_offsets(cells)
    return cells[offsets[:-1]], np.diff(offsets)


def count_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse matrices (rows, buckets, counts) that sum to the n-gram counts of a batch.

    Each covers a bounded chunk of characters, regardless of text length. Letters are lower-cased,
    ASCII digits and punctuation are treated as spaces, and all-space n-grams are skipped.
    """
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    normalised = [
        padding + text.translate(_NORMALISATION_TABLE).decode(errors="replace").lower()
        for text in raw
    ]
    joined = "".join([*normalised, padding])
    offsets = sizes_to_offsets([*map(len, normalised)])
    row_starts = np.arange(len(raw), dtype=np.uint32) << _BUCKET_BITS
    for start in range(0, offsets[-1], _STRETCH_CHARACTERS):
        stop = start + _STRETCH_CHARACTERS
        row_keys = np.repeat(row_starts, np.diff(offsets.clip(start, stop)))
        cells, counts = _count_cells(joined[start : stop + len(padding)], row_keys)
        rows, buckets = np.divmod(cells.astype(np.int64), _BUCKETS)
        non_blank = buckets > 0
        yield rows[non_blank], buckets[non_blank], counts[non_blank]


def _bucket_counts(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in slice_batches(batches, "text"):
            labels = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for rows, buckets, counts in count_ngrams(batch["text"]):
                np.add.at(totals, labels[rows] * _BUCKETS + buckets, counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "seen": totals[cells]})

    partial_counts = labelled.mapInArrow(count_partition, "cell long, seen long")
    cell_totals = (
        partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[cell_totals["cell"].to_numpy()] = cell_totals["seen"].to_numpy()
    return counts


def fit_language_model(docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicates.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all
    buckets, so an unseen n-gram favours no language, regardless of class imbalance.
    """
    labelled = docs.select("text", col("lang").cast("string")).dropna()
    class_sizes = (
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    languages = [row["lang"] for row in class_sizes]
    doc_counts = np.array([row["count"] for row in class_sizes], float)
    counts = _bucket_counts(labelled, languages)
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_likelihoods = np.log((1 - smoothing) * probs + smoothing / _BUCKETS).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add ``lang_pred``, predicted solely from the full ``text``, and its probability as ``score``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Other columns pass through, unless an output column
    has the same name.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def predict(texts: pa.Array) -> list[pa.Array]:
        if not len(log_priors):
            return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
        log_likelihoods = np.zeros((len(log_priors), len(texts)))
        for rows, buckets, counts in count_ngrams(texts):
            for total, log_probs in zip(log_likelihoods, likelihoods_bc.value):
                total += np.bincount(rows, counts * log_probs[buckets], len(texts))
        # Rescale because every character is counted once per n-gram length.
        log_joint = log_likelihoods.T / _MAX_NGRAM_LENGTH + log_priors
        scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letters = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        predicted_idx = np.where(has_letters, log_joint.argmax(axis=1), len(log_priors))
        return [labels.take(predicted_idx), pa.array(scores * has_letters)]

    return add_columns(
        docs, "text", predict, "lang_pred string, score double", keep_text
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``.

    Texts that are null, have no letters or are mostly in a script not seen in training are dropped.
    An empty model drops only the texts without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    metadata = struct("*").withField("text", lit(""))
    scored = identify_languages(
        docs.select(metadata.alias("doc"), "text"), model.with_unknown()
    )
    accepted = scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    restored_doc = col("doc").withField("text", col("text"))
    return accepted.select(restored_doc.alias("doc")).select("doc.*")
