import os
import random
import re
import string

import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_words,
)
from tests.support.tables import assert_same_rows, frame
from turnout.llm import decontamination, queries

WORD = re.compile(f"[^{re.escape(string.whitespace + string.punctuation)}]+")


def make_benchmark_df(spark, rows):
    return frame(spark, "item_id long, text string", rows)


def brute_force_matches(docs, items):
    def get_shingles(text):
        words = WORD.findall((text or "").lower())
        return set(zip(*(words[start:] for start in range(5))))

    def normalise(text):
        return " ".join(WORD.findall((text or "").lower()))

    shingled_items = [
        (item_id, get_shingles(text), normalise(text)) for item_id, text in items
    ]
    for doc_id, text in docs:
        doc_shingles = get_shingles(text)
        padded_text = f" {normalise(text)} "
        for item_id, item_shingles, phrase in shingled_items:
            if item_shingles and 2 * len(item_shingles & doc_shingles) >= len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )
            elif (
                not item_shingles and len(phrase) >= 10 and f" {phrase} " in padded_text
            ):
                yield doc_id, item_id, 1.0


def make_contaminated_corpus():
    """Generate documents and benchmark items of varying lengths.

    The documents contain exact, edited, truncated or fragmented copies of the items.
    """
    rng = random.Random(7)
    items = [
        random_words(f"item {n}", size)
        for n, size in enumerate([4, 5, 6, 12, 20, 37, 70, 150, 600] * 4)
    ]
    texts = []
    for item_id, item in enumerate(items):
        middle = len(item) // 2
        fragmented = [
            word for i in range(0, len(item), 9) for word in (*item[i : i + 9], "gap")
        ]
        variants = [
            item,
            replace_random_words(item, item_id, len(item) // 9),
            fragmented,
        ]
        for words in (
            *variants,
            item[: middle + 1],
            item[: middle + 2],
            item[: middle + 3],
        ):
            filler = random_words(len(texts), rng.choice([0, 30, 3000]))
            offset = rng.randint(0, len(filler))
            texts.append(" ".join([*filler[:offset], *words, *filler[offset:]]))
        texts.append(",\n".join(item).upper())
    texts += [
        " ".join(random_words("long", 300_000) + items[3]),
        " ".join(items[4] * 2000),
    ]
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return docs, list(
        enumerate([*map(" ".join, items), *EDGE_CASE_TEXTS, " ".join(items[4])])
    )


@pytest.mark.parametrize("index_bytes", [64 << 20, 50_000])
def test_finds_same_matches_as_brute_force(spark, index_bytes):
    docs, items = make_contaminated_corpus()
    docs_df = support.with_conflicting_columns(make_documents_df(spark, docs))
    matches_df = decontamination.find_benchmark_matches(
        docs_df, make_benchmark_df(spark, items), index_bytes=index_bytes
    )
    assert_same_rows(matches_df, brute_force_matches(docs, items))


def test_short_items_and_unsegmented_scripts_use_phrase_matching(spark, caplog):
    # The questions and documents are synthetic test data.
    items = [
        "Who wrote Hamlet?",
        "中国的首都是哪里",
        "春天,夏天,秋天,冬天,四季",
        "Photosynthesis",
        "yes",
    ]
    texts = [
        "Quiz: “WHO wrote\nHamlet”, and when?",
        "请问中国的首都是哪里呢",
        "一年有春天,夏天,秋天,冬天,四季分明",
        "photosynthesis",
        "Yes, who wrote Hamlets?",
        "who wrote",
        "Hamlet",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts), partitions=1)
    matches_df = decontamination.find_benchmark_matches(
        docs, make_benchmark_df(spark, list(enumerate(items)))
    )
    assert_same_rows(matches_df, [(i, i, 1.0) for i in range(4)])
    assert "1 benchmark items under 10 characters" in caplog.text


def test_items_are_shingled_on_executors(spark):
    driver_pid = os.getpid()

    class ExecutorOnlyRule(decontamination.ContainmentRule):
        def shingles_of(self, texts):
            if os.getpid() == driver_pid:
                raise RuntimeError("Shingled in the calling process")
            return super().shingles_of(texts)

    rows = [(i, " ".join(random_words(i, 20))) for i in range(6)]
    docs = make_documents_df(spark, rows)
    items = make_benchmark_df(spark, rows)
    matches_df = decontamination.find_benchmark_matches(
        docs, items, ExecutorOnlyRule(), index_bytes=4000
    )
    assert_same_rows(matches_df, [(i, i, 1.0) for i in range(6)])


def test_handles_null_and_duplicate_ids(spark):
    item = " ".join(random_words(1, 20))
    docs = make_documents_df(
        spark, [(None, item), (1, item), (1, item), (2, "clean"), (3, None)]
    )
    docs = support.with_conflicting_columns(docs)
    items = make_benchmark_df(spark, [(None, item), *[(1, item)] * 2])
    unflagged_rows = [(doc_id, False, 0, 0.0) for doc_id in (None, 2, 3)]
    assert_same_rows(
        decontamination.flag_contaminated(docs, items),
        [*unflagged_rows, *[(1, True, 2, 1.0)] * 2],
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs, items), docs.filter("not doc_id <=> 1")
    )


def test_handles_empty_inputs(spark):
    rows = [(1, "one two three four five")]
    assert decontamination.find_benchmark_matches(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    assert decontamination.find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).isEmpty()


def test_job_matches_brute_force(spark, folders):
    docs = support.read_sample_rows(folders["sample"], "documents", "doc_id", "text")
    items = support.read_sample_rows(folders["sample"], "benchmark", "item_id", "text")
    contaminated_ids = {doc_id for doc_id, _, _ in brute_force_matches(docs, items)}
    result_df = queries.benchmark_contamination(spark, folders["sample"])
    flags_df = result_df.select("doc_id", "contaminated")
    assert contaminated_ids
    assert_same_rows(
        flags_df, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in docs]
    )
