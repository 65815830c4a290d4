"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and encoding.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, struct, when

from turnout.cluster.scratch import materialise
from turnout.llm import bpe, decontamination, language, lines, minhash
from turnout.llm.queries import WORD_TOKENIZER, read_corpus
from turnout.llm.vocabulary import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, an unknown script or a low language score.

    The model is trained on all rows with a ``lang`` label, then scores labelled and unlabelled
    rows alike.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, and update ``n_chars``.

    Each such line is kept only in the document with the highest id. A document is dropped only if
    deduplication removes all its text. Null and empty texts pass through unchanged.
    """
    metadata = struct("*").withField("text", lit(""))
    deduped_df = lines.dedup_lines(
        docs.select("doc_id", "text", metadata.alias("others"))
    )
    text = when(col("text").isNotNull(), col("kept_text"))
    doc = col("others").withField("text", text)
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter(
        (col("n_dropped") == 0) | col("kept_text").rlike(r"\S")
    )
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return minhash.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with SHA-256 digests of the ids and decoded text."""
    encoded = bpe.round_trip(
        docs.select("doc_id", "text"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
