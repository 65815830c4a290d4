"""Line-level deduplication: boilerplate lines shared by many documents are kept in only one.

Uses only built-in DataFrame functions. Texts are split into lines and hashed once, the hashes are
indexed by ``line_runs``, and only the line numbers to drop are joined back to the texts.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    md5,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from turnout.cluster.scratch import materialise, create_scratch_folder
from turnout.cluster.skew import join_lookup
from turnout.llm.line_runs import LineFrequencyIndex

_ADDED_COLUMNS = ("n_lines", "n_dropped", "kept_text")


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def hash_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line_no`` and a 128-bit ``line_hash`` for each line.

    Lines are normalised before hashing by trimming ASCII whitespace and lower-casing A-Z.
    Normalised lines shorter than ``min_chars`` code points and rows with a null id are skipped.
    """
    valid_docs = docs.filter("doc_id is not null").selectExpr(
        "doc_id", "xxhash64(text) text_hash", "text"
    )
    lines = valid_docs.select(
        "doc_id", "text_hash", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    stripped = btrim("line", lit(string.whitespace))
    return lines.filter(length(stripped) >= min_chars).select(
        "doc_id",
        "text_hash",
        "line_no",
        unhex(md5(_lower_ascii(stripped))).alias("line_hash"),
    )


def drop_common_lines(
    docs: DataFrame, lines: DataFrame, index: LineFrequencyIndex
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to documents, given their hashed lines."""
    common = join_lookup(lines, index.common_lines(), ["line_hash"], "inner")
    lines_to_drop = common.filter("doc_id <> keeper").groupBy("doc_id", "text_hash")
    lines_to_drop = materialise(
        lines_to_drop.agg(collect_set("line_no").alias("dropped"))
    )

    packed = docs.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("doc"), "doc_id", xxhash64("text").alias("text_hash")
    )
    joined = join_lookup(packed, lines_to_drop, ["doc_id", "text_hash"])
    joined = joined.select("doc", "dropped", _split_lines("doc.text").alias("lines"))
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    kept_text = array_join(transform(kept_indices, lambda idx: col("lines")[idx]), "\n")
    cleaned = joined.select(
        "doc",
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        coalesce(kept_text, "doc.text", lit("")).alias("kept_text"),
    )
    return cleaned.select("doc.*", *_ADDED_COLUMNS)


def _split_by_id_range(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split into id ranges of similar size, largest ids first because those keep their lines."""
    quantiles = [(n_batches - i) / n_batches for i in range(n_batches)]
    boundaries = lines.agg(percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    batches = []
    for boundary in dict.fromkeys(boundaries[1:]):
        batches.append(lines.filter(col("doc_id") > boundary))
        lines = lines.filter(col("doc_id") <= boundary)
    return [*batches, lines]


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across a corpus, adding ``n_lines``, ``n_dropped`` and ``kept_text``.

    A normalised line (see ``hash_lines``) that occurs in at least ``min_docs`` documents is removed
    from all but the one with the largest ``doc_id``. The corpus is loaded into a new index in
    ``batches`` batches; the batch count does not affect the result.

    A null or empty text counts as one empty line. Rows with the same id count as one document but
    are cleaned independently. Rows with a null id are neither counted nor changed. Other columns
    pass through, unless an output column has the same name.
    """
    lines = materialise(hash_lines(docs, min_chars))
    index = LineFrequencyIndex(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "lines"), min_docs
    )
    for batch_id, batch in enumerate(_split_by_id_range(lines, batches)):
        index.add(batch_id, batch)
    return drop_common_lines(docs, lines, index)
