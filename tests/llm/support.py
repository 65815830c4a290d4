"""Synthetic data and shared helpers for the corpus tests."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support.tables import frame, tuples

# Synthetic edge cases for word splitting, line splitting, case folding and Unicode handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ONE ",
    "two words",
    "12345 !!! ---",
    "École ÉCOLE école école İstanbul ΟΔΟΣ straße ǅ ﬁn",
    "no break em\u0085next　wide\x1c\x1f\x00    end",
    "汉字没有空格，句子也很长。" * 9,
    "🙂👩‍👩‍👧 " * 12,
    "it's they'RE we'll 'd ''s 3.14 1,000",
    "a\n\n<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
]
# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id group a b data start lines line dropped doc others score lang_pred kept kept_text n_lines"
    " n_tokens text_hash payload content count home part_no item_id containment x.y"
).split()


def make_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows."""
    return frame(spark, "doc_id long, text string", list(rows)).repartition(partitions)


def with_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def random_words(seed, count, vocab_size=5000):
    """Generate a reproducible list of synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with ``n_edits`` random positions replaced by new words."""
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return words


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def read_sample_rows(sf_dir, table, *columns):
    return tuples(pq.read_table(f"{sf_dir}/{table}.parquet", columns=list(columns)))


def run_sql_on_documents(sf_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sf_dir}/documents.parquet").create_view("documents")
        return pa.table(conn.sql(query))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
