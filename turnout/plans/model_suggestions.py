"""Call a language model from the executors to get suggestions for unresolved titles.

A model is any picklable function that maps a prompt to a reply; this package does not include
one. Titles without a model suggestion fall back to word overlap, and ``source`` records which
method was used. Without a model, the prompts are only written out for an external service.
"""

import shlex
import subprocess
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, localtimestamp, when

from turnout.cluster.parallel import run_together
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import (
    semi_join,
    repartition_full_parallelism,
    with_monotonic_id,
)
from turnout.operators import prompts, review, suggestions
from turnout.operators.lookups import find_uncategorised_titles, unmapped_titles
from turnout.plans.curation import read_replies
from turnout.plans.workspace import Workspace, with_raw_titles
from turnout.schemas import LONG, OTHER, STRING, TITLE_KEY, make_schema
from turnout.sources.tables import empty_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMMAND_SETTING = "spark.turnout.model.command"
_ANSWERS_SCHEMA = make_schema(club_id=LONG, session_name=STRING, suggested=STRING)

Model = Callable[[str], str | None]


def make_command_model(command: str, timeout_seconds: float = 60) -> Model:
    """Create a model that runs ``command`` with the prompt on stdin and raises on failure."""

    def run_command(prompt: str) -> str:
        result = subprocess.run(
            shlex.split(command),
            input=prompt,
            encoding="utf-8",
            capture_output=True,
            timeout=timeout_seconds,
        )
        if result.returncode:
            raise ChildProcessError(
                f"exit status {result.returncode}: {result.stderr.strip()}"
            )
        return result.stdout

    return run_command


def get_configured_model(spark: SparkSession) -> Model | None:
    """Return the model configured in ``spark.turnout.model.command``, or None if unset."""
    command = spark.conf.get(COMMAND_SETTING, None)
    return make_command_model(command) if command else None


def _try_call_model(model: Model, prompt: str) -> list[str | None]:
    """Return ``[reply, None]`` or ``[None, error]``, so one failed call does not fail the batch."""
    try:
        return [model(prompt), None]
    except (OSError, subprocess.SubprocessError) as error:
        return [None, f"{type(error).__name__}: {error}"]


def _fetch_suggestions(
    workspace: Workspace,
    topic: str,
    batched_titles: DataFrame,
    requests: DataFrame,
    model: Model | None,
) -> DataFrame:
    """Return the model's ``suggested`` value for each requested title that it answered."""
    requests = workspace.report(
        f"{topic}_prompts", with_monotonic_id(requests, prompts.PROMPT_KEY, "reply_id")
    )
    if model is None:
        return empty_table(workspace.spark, _ANSWERS_SCHEMA)

    @arrow_udf("array<string>")
    def call_model_udf(prompt_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_try_call_model(model, prompt) for prompt in prompt_batch.to_pylist()],
            pa.list_(pa.string()),
        )

    responses = repartition_full_parallelism(requests, ["reply_id"]).select(
        "reply_id",
        "club_id",
        lit(topic).alias("topic"),
        localtimestamp().alias("received_at"),
        call_model_udf.asNondeterministic()("prompt").alias("outcome"),
    )
    responses = responses.selectExpr(
        "* except (outcome)", "outcome[0] as reply_text", "outcome[1] as error"
    )
    saved_responses = workspace.report(f"{topic}_replies", responses)
    replies = saved_responses.filter("error is null").drop("error")
    if replies.isEmpty() and (first_failure := saved_responses.first()):
        raise RuntimeError(f"No call to the model succeeded. {first_failure['error']}")
    pairs = review.suggestions(
        read_replies(workspace, replies, f"rejected_{topic}_replies")
    )
    requested_titles = batched_titles.join(requests, list(prompts.PROMPT_KEY))
    return semi_join(pairs, requested_titles, review.SUGGESTION_KEY).select(
        _ANSWERS_SCHEMA.names
    )


def _coalesce_with_fallback(
    model_suggestions: DataFrame, fallback: DataFrame, output_col: str
) -> DataFrame:
    source = when(col("suggested").isNull(), "word_overlap").otherwise("model")
    return fallback.join(model_suggestions, list(TITLE_KEY), "left").select(
        *TITLE_KEY,
        coalesce("suggested", output_col).alias(output_col),
        source.alias("source"),
    )


def request_name_suggestions(
    workspace: Workspace, unmapped: DataFrame, types: DataFrame, model: Model | None
) -> DataFrame:
    """Return a ``suggested_name`` per unmapped title: a canonical name or a cleaned-up new one."""
    titles = materialise(unmapped.select(*TITLE_KEY))

    def query_model() -> DataFrame:
        batched_titles = prompts.assign_prompts(titles)
        requests = prompts.build_name_prompts(batched_titles, types)
        return _fetch_suggestions(
            workspace, review.NAME_TOPIC, batched_titles, requests, model
        )

    model_suggestions, fallback = run_together(
        workspace.spark, query_model, lambda: suggestions.suggest_names(titles, types)
    )
    return _coalesce_with_fallback(
        model_suggestions.filter("suggested <> ''"), fallback, "suggested_name"
    )


def request_category_suggestions(
    workspace: Workspace,
    uncategorised: DataFrame,
    types: DataFrame,
    model: Model | None,
) -> DataFrame:
    """Return a ``suggested_category`` per title.

    Model suggestions are ignored unless they are ``Other`` or a category the club already uses.
    """
    titles = materialise(uncategorised.select(*TITLE_KEY))

    def query_model() -> DataFrame:
        batched_titles = prompts.assign_prompts(titles)
        requests = prompts.build_category_prompts(batched_titles, types)
        return _fetch_suggestions(
            workspace, review.CATEGORY_TOPIC, batched_titles, requests, model
        )

    model_suggestions, fallback = run_together(
        workspace.spark, query_model, lambda: suggestions.suggest_types(titles, types)
    )
    is_other = col("suggested") == OTHER
    club_categories = types.withColumnRenamed("category", "suggested")
    valid_suggestions = semi_join(
        model_suggestions.filter(~is_other), club_categories, ["club_id", "suggested"]
    )
    return _coalesce_with_fallback(
        valid_suggestions.union(model_suggestions.filter(is_other)),
        fallback,
        "suggested_category",
    )


def suggest_for_open_titles(workspace: Workspace, model: Model | None) -> DataFrame:
    """Suggest names and categories for unresolved titles in the history, as replies for review."""
    history = with_raw_titles(workspace.history.read())
    lookups = workspace.lookups()
    names = request_name_suggestions(
        workspace, unmapped_titles(history, lookups), lookups.types, model
    )
    uncategorised = find_uncategorised_titles(history, lookups)
    categories = request_category_suggestions(
        workspace, uncategorised, lookups.types, model
    )
    return review.as_replies(names, review.NAME_TOPIC, "suggested_name").union(
        review.as_replies(categories, review.CATEGORY_TOPIC, "suggested_category")
    )
