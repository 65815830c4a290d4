import random
from collections import defaultdict

import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support.tables import assert_same_rows, assert_same_table
from turnout.llm import lines, queries
from turnout.llm.line_runs import LineFrequencyIndex

COMMON_LINE = "A line that is long enough to count"


def reference_dedup_lines(rows):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= 20:
                doc_ids_by_line[normalise(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        kept_lines = [
            s
            for s in doc_lines
            if doc_id is None or max_id_by_line.get(normalise(s), doc_id) == doc_id
        ]
        yield doc_id, len(doc_lines), len(doc_lines) - len(kept_lines), "\n".join(
            kept_lines
        )


def make_corpus():
    rng = random.Random(5)
    pool = [f"made-up line number {n} of the pool" for n in range(150)] + [
        COMMON_LINE
    ] * 60
    pool += [
        COMMON_LINE.upper(),
        f"\t\x0b {COMMON_LINE}\r",
        f" {COMMON_LINE}",
        "",
        "short",
    ] * 4
    pool += [
        "É" * 20,
        "é" * 20,
        "É" * 19 + "A",
        "É" * 19 + "a",
        "🙂" * 19,
        "🙂" * 20,
    ] * 2
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for _ in range(150)]
    return list(enumerate([*EDGE_CASE_TEXTS, *texts], -30))


@pytest.mark.parametrize("batches", [1, 10])
def test_dedup_is_independent_of_batch_count(spark, batches):
    rare_line = "Only two documents hold this line"
    rows = [
        *make_corpus(),
        (None, COMMON_LINE),
        (900, rare_line),
        (900, rare_line),
        (901, rare_line),
        (7, COMMON_LINE),
    ]
    rows.append((-99, "\n".join([COMMON_LINE, "stays"] * 100_000)))
    deduped_df = lines.dedup_lines(
        support.with_conflicting_columns(make_documents_df(spark, rows)),
        batches=batches,
    )
    expected = [(*row, "extra") for row in reference_dedup_lines(rows)]
    assert_same_rows(
        deduped_df.select("doc_id", "n_lines", "n_dropped", "kept_text", "lines"),
        expected,
    )


def test_index_persists_compacts_and_replays_idempotently(spark, tmp_path):
    docs = make_documents_df(spark, make_corpus())
    hashed_df = lines.hash_lines(docs)
    index_dir = str(tmp_path / "an index")
    for batch_id in (0, 1, 1, 2, 0, 3, 4):
        index = LineFrequencyIndex(spark, index_dir, fanout=2)
        index.add(batch_id, hashed_df.where(f"pmod(doc_id, 5) = {batch_id}"))
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    deduped_df = lines.drop_common_lines(docs, hashed_df, index).drop("text")
    assert_same_rows(deduped_df, reference_dedup_lines(make_corpus()))


def test_batch_merge_does_not_shuffle_existing_runs(spark, tmp_path):
    index = LineFrequencyIndex(spark, str(tmp_path))
    index.add(
        0,
        lines.hash_lines(
            make_documents_df(spark, [(n, COMMON_LINE) for n in (5, 6, 7)])
        ),
    )
    next_batch_df = lines.hash_lines(
        make_documents_df(
            spark, [(1, COMMON_LINE), (9, COMMON_LINE), (2, COMMON_LINE + "!")]
        )
    )
    next_batch_df.selectExpr("line_hash", "doc_id as keeper").write.parquet(
        f"{tmp_path}/entries"
    )
    updates_df = index.news(spark.read.parquet(f"{tmp_path}/entries"))
    plan = support.get_executed_plan(updates_df)
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )
    assert_same_rows(updates_df.select("keeper"), [(9,), (2,)])


def test_handles_empty_input(spark):
    assert lines.dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql_and_cleans_up_tables(spark, folders):
    result_df = queries.repeated_lines(spark, folders["sample"])
    assert not any(
        word in support.get_executed_plan(result_df)
        for word in ("Python", "Arrow", "Pandas")
    )
    assert not spark.catalog.listTables(pattern="line_run*")
    expected = support.run_sql_on_documents(
        folders["sample"], queries.REPEATED_LINES_SQL
    )
    assert_same_table(result_df.toArrow(), expected)
