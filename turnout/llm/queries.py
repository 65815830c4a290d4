"""Predefined corpus jobs over a folder of Parquet tables. Each returns one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from turnout.cluster.scratch import create_scratch_folder
from turnout.llm import (
    bpe,
    decontamination,
    embeddings,
    language,
    lines,
    minhash,
    repeats,
    warc,
)
from turnout.llm.token_counts import count_tokens
from turnout.llm.vocabulary import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# DuckDB SQL reference implementations of two of the jobs, not intended to scale.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
starts AS (
    SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS place
    FROM words WHERE len(words) > 0),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 2], ' ') AS shingle FROM starts),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
        AND doc_id < max(doc_id) OVER alike AS dropped
    FROM keyed WINDOW alike AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus folder without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(id_column: str) -> Column:
    """Return whether a row is in the deterministic 25% holdout set excluded from training."""
    return (crc32(col(id_column).cast("string")) % 4).eqNullSafe(2)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return minhash.cluster_near_duplicates(
        read_corpus(spark, sf_dir), shingle_words=3, threshold=0.85
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    texts = read_corpus(spark, sf_dir).select("doc_id", "text")
    return bpe.round_trip(texts, resolve_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.93 and report each vector's links."""
    return embeddings.near_duplicate_vectors(
        read_corpus(spark, sf_dir, "embeddings"), 0.93
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return substring deduplication statistics for each document.

    Repeated substrings of at least 50 bytes are kept only in the first document containing them.
    """
    return repeats.remove_repeats(read_corpus(spark, sf_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line deduplication statistics for each document.

    Lines of at least 20 characters that occur in three or more documents are kept only in the last.
    """
    texts = read_corpus(spark, sf_dir).select("doc_id", "text")
    return lines.dedup_lines(texts, min_chars=20, min_docs=3).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def warc_round_trip(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with duplicates as revisit records, and read back record metadata."""
    folder = output_dir or create_scratch_folder(spark, "archive")
    warc.write_archive(read_corpus(spark, sf_dir, "pages"), folder, revisit_min_bytes=0)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item's five-word shingles."""
    benchmark_items = read_corpus(spark, sf_dir, "benchmark")
    return decontamination.flag_contaminated(
        read_corpus(spark, sf_dir), benchmark_items
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 512-token context limit."""
    counts = count_tokens(
        read_corpus(spark, sf_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language using a model trained without the holdout set."""
    docs = read_corpus(spark, sf_dir)
    model = language.fit_language_model(docs.filter(~held_out("doc_id")))
    texts = docs.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return language.identify_languages(texts, model, keep_text=False)
