"""Build LLM prompts for a club's unresolved titles.

Each club's titles are split into batches, so every prompt has a bounded size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    floor,
    format_string,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from turnout.cluster.skew import join_lookup, with_row_number, top_per_key
from turnout.operators.lookups import category_examples
from turnout.operators.spelling import find_similar_spellings
from turnout.schemas import OTHER, TITLE_KEY

PROMPT_KEY = ("club_id", "prompt_no")
TITLES_PER_PROMPT = 25
EXAMPLE_TITLES = 100

_NAME_PROMPT = """A sports club keeps one standard title for each of its sessions.
Standard titles: %s
Titles found in its attendance exports: %s
Give each found title the standard title that it stands for. If it is a session of its own, give \
it a tidy new title. Reply with one JSON object from found title to title, and nothing else."""

_CATEGORY_PROMPT = f"""A sports club sorts its sessions into categories.
Categories: %s
Sessions sorted so far: %s
Sessions to sort: %s
Pick one of the categories for each session to sort, or "{OTHER}" if none fits. Reply with one \
JSON object from session to category, and nothing else."""


def assign_prompts(titles: DataFrame) -> DataFrame:
    """Split each club's titles into batches, adding the batch number as ``prompt_no``."""
    numbered = with_row_number(
        titles.select(*TITLE_KEY), ["club_id"], ["session_name"], "n", start=0
    )
    return numbered.select(
        *TITLE_KEY, floor(col("n") / TITLES_PER_PROMPT).alias("prompt_no")
    )


def _json_list(column: str) -> Column:
    return to_json(sort_array(collect_set(column)))


def _collect_prompt_titles(batched_titles: DataFrame) -> DataFrame:
    return batched_titles.groupBy(*PROMPT_KEY).agg(
        _json_list("session_name").alias("titles")
    )


def build_name_prompts(batched_titles: DataFrame, types: DataFrame) -> DataFrame:
    """Build a ``prompt`` per batch that asks for canonical titles.

    Each prompt lists the canonical titles that fuzzy-match the batch, plus the club's first
    ``EXAMPLE_TITLES`` canonical titles as examples.
    """
    matches = find_similar_spellings(batched_titles, types, ["club_id"]).join(
        batched_titles, list(TITLE_KEY)
    )
    club_examples = top_per_key(
        types, ["club_id"], ["session_name"], EXAMPLE_TITLES, "place"
    )
    examples = (
        batched_titles.select(*PROMPT_KEY).distinct().join(club_examples, "club_id")
    )
    candidates = matches.select(*PROMPT_KEY, "candidate").union(
        examples.select(*PROMPT_KEY, "session_name")
    )
    per_prompt = candidates.groupBy(*PROMPT_KEY)
    choices = per_prompt.agg(_json_list("candidate").alias("choices"))
    prompt_inputs = (
        _collect_prompt_titles(batched_titles)
        .join(choices, list(PROMPT_KEY), "left")
        .fillna({"choices": "[]"})
    )
    prompt = format_string(_NAME_PROMPT, "choices", "titles")
    return prompt_inputs.select(*PROMPT_KEY, prompt.alias("prompt"))


def build_category_prompts(batched_titles: DataFrame, types: DataFrame) -> DataFrame:
    """Build a categorisation ``prompt`` per batch from the club's categories and first examples."""
    examples = sort_array(collect_list(struct("session_name", "category")))
    context = (
        category_examples(types)
        .groupBy("club_id", to_json("available_categories").alias("categories"))
        .agg(to_json(map_from_entries(examples)).alias("examples"))
    )
    prompt_inputs = join_lookup(
        _collect_prompt_titles(batched_titles), context, ["club_id"]
    )
    prompt_inputs = prompt_inputs.fillna({"categories": "[]", "examples": "{}"})
    prompt = format_string(_CATEGORY_PROMPT, "categories", "examples", "titles")
    return prompt_inputs.select(*PROMPT_KEY, prompt.alias("prompt"))
