"""Tests the approximate and ML jobs against exact results or ground truth."""

from datetime import date, timedelta

import pytest

from tests.support.tables import (
    assert_same_rows,
    read_rows,
    run_sql,
    tuples,
    write_tables,
)
from turnout.queries.models import FIRST_FORECAST_MONTH, LAPSE_CUTOFF
from turnout.queries.registry import JOBS
from turnout.queries.statements import load_statement
from turnout.schemas import SPORTS, TABLE_SCHEMAS

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward"])


@pytest.fixture
def stated(folders, tables):
    return lambda name: tuples(run_sql(folders[tables], load_statement(name)))


def mean(values):
    values = list(values)
    return sum(values) / len(values)


@parametrize_datasets
@pytest.mark.parametrize("job", ["approx_active_members"])
def test_active_member_estimates_are_close_to_exact_counts(result, folders, tables):
    active_members = {}
    for club, member, _, day, _, attended in read_rows(folders[tables], "attendance"):
        for span in (f"{day:%Y-%m}", f"{day:%Y}", "all") if member is not None else ():
            for scope in (club, None) if attended > 0 else ():
                active_members.setdefault((scope, span), set()).add((club, member))
    assert_same_rows(result.select(["club_id", "time_span"]), active_members)
    for club, span, estimate in tuples(result):
        assert estimate == pytest.approx(
            len(active_members[club, span]), rel=0.03, abs=1
        )


@parametrize_datasets
@pytest.mark.parametrize("job", ["approx_head_count_quantiles"])
def test_quantile_rank_error_is_within_one_percent(result, stated):
    groups = {}
    for _, _, day, _, attended, category, *_ in stated("enrich_sessions"):
        groups.setdefault((category, day.replace(day=1)), []).append(attended)
    assert_same_rows(
        result.select(range(3)), [(*key, len(group)) for key, group in groups.items()]
    )
    for category, month, _, *estimates in tuples(result):
        counts = groups[category, month]
        for quantile, estimate in zip((0.25, 0.5, 0.9), estimates):
            assert estimate in counts
            assert mean(count < estimate for count in counts) <= quantile + 0.01
            assert mean(count <= estimate for count in counts) >= quantile - 0.01


@parametrize_datasets
@pytest.mark.parametrize("job", ["approx_nearest_title"])
def test_nearest_title_has_exact_similarity_and_high_recall(result, stated):
    def trigrams(title):
        return {title.lower()[i : i + 3] for i in range(len(title) - 2)}

    candidates = {title: trigrams(title) for _, title, _ in stated("types_in_force")}
    assert_same_rows(
        result.select(range(2)), [row[:2] for row in stated("unmapped_names")]
    )
    hits = []
    for _, title, nearest, similarity in tuples(result):
        query_grams = trigrams(title)
        jaccard = {
            other: len(query_grams & grams) / (len(query_grams | grams) or 1)
            for other, grams in candidates.items()
        }
        assert similarity == jaccard.get(nearest) and (similarity or 1) >= 0.6
        if max(jaccard.values()) >= 0.6:
            hits.append((similarity or 0) >= max(jaccard.values()) - 0.05)
    assert mean(hits) >= 0.97


@parametrize_datasets
@pytest.mark.parametrize("job", ["learn_title_categories"])
def test_category_model_generalises_to_held_out_clubs(result, stated, tables):
    examples = [
        (club, title, category if category in SPORTS else "Other", club % 5 == 0)
        for club, title, category in stated("types_in_force")
    ]
    assert_same_rows(result.select(range(4)), examples)
    rows = tuples(result)
    assert {row[4] for row in rows} <= {*SPORTS, "Other"}
    assert len({(row[1].lower(), row[4]) for row in rows}) == len(
        {row[1].lower() for row in rows}
    )
    if tables == "sample":
        assert mean(row[2] == row[4] for row in rows if row[3]) >= 0.8


def test_models_return_predictions_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        session_types=[(1, 5, "Pool Swim", "Swim"), (2, 5, "Hill Run", "Run")],
        name_mappings=[(1, 5, "pool swim!", "Pool Swim")],
    )
    assert {
        row[4] for row in tuples(JOBS["learn_title_categories"](spark, folder))
    } == {"Other"}
    assert [row[4] for row in tuples(JOBS["learn_name_matches"](spark, folder))] == [
        "Pool Swim"
    ]


@parametrize_datasets
@pytest.mark.parametrize("job", ["learn_name_matches"])
def test_name_matching_generalises_to_held_out_clubs(result, stated, tables):
    canonical = {row[:2] for row in stated("types_in_force")}
    examples = [
        (club, raw, target, club % 5 == 0)
        for club, raw, target in stated("mappings_in_force")
        if (club, target) in canonical and (club, raw) not in canonical
    ]
    assert_same_rows(result.select(range(4)), examples)
    rows = tuples(result)
    assert all((row[0], row[4]) in canonical and 0 <= row[5] <= 1 for row in rows)
    if tables == "sample":
        assert mean(row[2] == row[4] for row in rows if row[3]) >= 0.8


@parametrize_datasets
@pytest.mark.parametrize("job", ["forecast_monthly_attendance"])
def test_forecast_outperforms_last_month_baseline(result, stated, tables):
    means = {row[:4]: row[7] for row in sorted(stated("stream_monthly_trend"))}
    baselines = {
        key[:3]: means[key]
        for key in means
        if date(2025, 6, 1) <= key[3] < date(2025, 9, 1)
    }
    expected_keys = [
        (*series, date(2025, month, 1)) for series in baselines for month in (9, 10, 11)
    ]
    assert_same_rows(
        result.select(range(6)),
        [(*k, baselines[k[:3]], means.get(k)) for k in expected_keys],
    )
    assert all(0 <= row[6] < float("inf") for row in tuples(result))
    eval_rows = [row[4:] for row in tuples(result) if row[5] is not None]
    if tables == "sample":
        baseline_mae = mean(abs(baseline - actual) for baseline, actual, _ in eval_rows)
        assert (
            mean(abs(forecast - actual) for _, actual, forecast in eval_rows)
            < 0.85 * baseline_mae
        )


@parametrize_datasets
@pytest.mark.parametrize("job", ["predict_member_lapse"])
def test_lapsed_members_have_higher_risk_scores(result, folders, tables):
    active_days, horizon = {}, timedelta(90)
    for club, member, _, day, _, attended in read_rows(folders[tables], "attendance"):
        if (
            member is not None
            and attended > 0
            and -horizon <= day - LAPSE_CUTOFF < horizon
        ):
            active_days.setdefault((club, member), set()).add(day)
    expected = [
        (
            *member_key,
            len(pre_cutoff_days),
            max(pre_cutoff_days),
            pre_cutoff_days == days,
        )
        for member_key, days in active_days.items()
        if (pre_cutoff_days := {day for day in days if day < LAPSE_CUTOFF})
    ]
    assert_same_rows(result.select(range(5)), expected)
    lapsed_risks = [risk for *_, did_lapse, risk in tuples(result) if did_lapse]
    retained_risks = [risk for *_, did_lapse, risk in tuples(result) if not did_lapse]
    assert all(0 <= risk <= 1 for risk in lapsed_risks + retained_risks)
    if tables == "sample":
        assert (
            mean((a > b) + (a == b) / 2 for a in lapsed_risks for b in retained_risks)
            >= 0.8
        )


def _with_altered_targets(table, row):
    """Return the row with its target replaced if it is held out from training."""
    if table == "session_types" and row[1] % 5 == 0:
        return *row[:3], "Run"
    if table == "name_mappings" and row[1] % 5 == 0:
        return *row[:3], "Pool"
    if table == "session_counts" and row[2] >= FIRST_FORECAST_MONTH:
        return *row[:4], 77
    if table == "attendance" and row[3] >= LAPSE_CUTOFF:
        return *row[:5], 1 - row[5]
    return row


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize(
    ("job", "answers", "columns"),
    [
        ("learn_title_categories", "session_types", [0, 1, 4]),
        ("learn_name_matches", "name_mappings", [0, 1, 5]),
        ("forecast_monthly_attendance", "session_counts", [0, 1, 2, 3, 6]),
        ("predict_member_lapse", "attendance", [0, 1, 5]),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, result, job, answers, columns, folders, tmp_path
):
    table_rows = {
        table: read_rows(folders["awkward"], table) for table in TABLE_SCHEMAS
    }
    table_rows[answers] = [
        _with_altered_targets(answers, row) for row in table_rows[answers]
    ]
    altered_result = JOBS[job](spark, write_tables(tmp_path, **table_rows)).toArrow()
    before, after = (
        {r[:-1]: r[-1] for r in tuples(t.select(columns))}
        for t in (result, altered_result)
    )
    common_keys = before.keys() & after.keys()
    assert any(key[0] == 5 for key in common_keys)
    assert all(before[key] == after[key] for key in common_keys)
