import random

import pytest
from tokenizers import Tokenizer

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support.tables import assert_same_rows
from turnout.llm import queries
from turnout.llm.token_counts import count_tokens
from turnout.llm.vocabulary import resolve_tokenizer_path

FRAGMENTS = [
    *" \n\n'sa1.é汉，🙂 ",
    "   ",
    "'re",
    "'ll",
    "the",
    "2024",
    "<|endoftext|>",
    "|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


def reference_token_counts(tokenizer_path, rows):
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(("chunk_bytes", "overlap"), [(1, 1), (7, 2), (64, 16)])
def test_chunked_token_counts_match_full_text_counts(spark, path, chunk_bytes, overlap):
    rng = random.Random(chunk_bytes)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(90))) for _ in range(150)
    ]
    long_runs = [
        "a" * 900,
        " " * 700 + "x",
        "x " + "\n" * 500,
        "7" * 300 + " then " + "é" * 300,
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *random_texts, *long_runs, "<|endoftext|>" * 40])
    )
    counts_df = count_tokens(make_documents_df(spark, rows), path, chunk_bytes, overlap)
    assert_same_rows(counts_df, reference_token_counts(path, rows))


def test_handles_large_texts_and_edge_case_rows(spark, path):
    large_text = " ".join(support.random_words(1, 200_000))
    rows = [
        (1, large_text),
        (1, "same id"),
        (None, large_text + "q" * 100_000 + " end"),
        (None, "no id"),
    ]
    docs = support.with_conflicting_columns(make_documents_df(spark, rows + rows))
    assert_same_rows(count_tokens(docs, path), reference_token_counts(path, rows))


def test_handles_empty_input(spark, path):
    assert count_tokens(make_documents_df(spark, []), path).isEmpty()


def test_rejects_tokenizer_without_byte_level_pattern(spark):
    with pytest.raises(ValueError, match="byte-level pattern"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(queries.WORD_TOKENIZER)
        )


def test_job_matches_reference_token_counts(spark, path, folders):
    rows = support.read_sample_rows(folders["sample"], "documents", "doc_id", "text")
    expected = [(*row, row[2] > 512) for row in reference_token_counts(path, rows)]
    assert_same_rows(queries.token_counts(spark, folders["sample"]), expected)
