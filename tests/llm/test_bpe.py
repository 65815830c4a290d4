import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support.tables import assert_same_rows, frame
from turnout.llm import bpe, queries, vocabulary
from turnout.llm.batches import sizes_to_offsets
from turnout.llm.merge_tree import MergeTable, merge_words
from turnout.llm.vocabulary import resolve_tokenizer_path

FRAGMENTS = [*" \n\t\r'sa1.é́ 　İΣ", "  ", "'re", "the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.Codec(path)


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_library(codec, tokenizer, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    ids_per_text = (part.tolist() for part in np.split(ids, offsets[1:-1]))
    actual = list(zip(ids_per_text, codec.decode(ids, offsets).to_pylist()))
    assert actual == [reference_round_trip(tokenizer, text) for text in texts]


def reference_merge(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(word, word[1:])) if p in ranks
    ]:
        _, i = min(candidates)
        word = [*word[:i], merges[word[i], word[i + 1]], *word[i + 2 :]]
    return word


@pytest.mark.parametrize("count", [10, 2000])
def test_merges_leftmost_lowest_rank_pair_first(count):
    merges = {
        (0, 0): 3,
        (1, 0): 4,
        (3, 3): 5,
        (3, 0): 6,
        (0, 1): 7,
        (4, 7): 8,
        (2, 5): 9,
    }
    rng = random.Random(count)
    words = [rng.choices([0, 0, 0, 1, 2], k=rng.randrange(40)) for _ in range(count)]
    symbols = np.array([symbol for word in words for symbol in word])
    ids, offsets = merge_words(
        symbols, sizes_to_offsets([*map(len, words)]), MergeTable(merges)
    )
    merged = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert merged == [reference_merge(word, merges) for word in words]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_round_trip_matches_reference_for_all_latin_1_pairs(codec, library):
    chars = [*map(chr, range(256))]
    assert_matches_library(
        codec, library, [" ".join(a + b for b in chars) for a in chars]
    )


def test_round_trip_matches_reference_for_very_long_words(codec, library):
    letters = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    assert_matches_library(codec, library, ["a" * 65_536, letters, " " * 5000 + "x"])


def test_word_cache_eviction_does_not_change_output(path, library, monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 5000)
    codec = bpe.Codec(path)
    for seed in range(5):
        assert_matches_library(
            codec, library, [" ".join(support.random_words(seed, 200, 300))]
        )


def test_preserves_extra_columns_for_edge_case_rows(spark, path, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "again"),
        (1, "again"),
        (2, "ab " * 10**6),
    ]
    encoded = bpe.encode(
        support.with_conflicting_columns(make_documents_df(spark, rows)), path
    )
    decoded = bpe.decode(encoded.withColumn("ids", encoded["token_ids"]), path)
    expected = [
        (doc_id, *reference_round_trip(library, text), "extra") for doc_id, text in rows
    ]
    assert_same_rows(decoded.select("doc_id", "ids", "decoded", "`x.y`"), expected)


def test_decode_skips_null_and_unknown_ids(spark, path, library):
    ids_df = frame(
        spark, "token_ids array<int>", [(None,), ([],), ([70, None, 999_999, -1, 71],)]
    )
    assert_same_rows(
        bpe.decode(ids_df, path), [("",), ("",), (library.decode([70, 71]),)]
    )


def test_handles_empty_input(spark, path):
    assert bpe.round_trip(make_documents_df(spark, []), path).isEmpty()


def test_job_matches_reference_digests_without_shuffle(spark, folders):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in support.read_sample_rows(
        folders["sample"], "documents", "doc_id", "text"
    ):
        ids, decoded = reference_round_trip(tokenizer, text)
        parts = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(part).hexdigest() for part in parts))
        )
    result_df = queries.bpe_round_trip(spark, folders["sample"])
    assert "Exchange" not in support.get_executed_plan(result_df)
    assert_same_rows(result_df, expected)
