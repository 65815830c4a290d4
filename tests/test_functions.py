"""Test column expressions against hand-picked and generated values."""

import json
import random
import re
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, sort_array

from tests.support.tables import frame, tuples
from turnout.functions import cells, dates, display, text


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column expression to values and returns {value: result}."""

    def run(expression, values, data_type="string"):
        df = frame(
            spark, f"value {data_type}", [(value,) for value in values]
        ).repartition(2)
        return dict(
            tuples(df.select("value", expression(col("value")).alias("result")))
        )

    return run


def test_mark_value_truncates_numbers_and_defaults_to_zero(evaluate):
    numbers = {
        "1": 1,
        "1.0": 1,
        " +1.9 ": 1,
        "-1.9": -1,
        "2": 2,
        "007": 7,
        "5.": 5,
        "25E-1": 2,
    }
    exact = {
        "0.99999999999999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        ".005e3": 5,
    }
    invalid = [
        None,
        "",
        ".",
        "x",
        "1d",
        "1,0",
        "1\n",
        "٣",
        "NaN",
        "9223372036854775808",
        "1e9999",
    ]
    expected = (
        numbers | exact | dict.fromkeys([*invalid, "1e-99999999999999999999", "0e5"], 0)
    )
    assert evaluate(cells.mark_value, expected) == expected


def test_session_start_parses_only_complete_iso_dates(evaluate):
    expected = {
        "2025-04-09": datetime(2025, 4, 9),
        "2025-04-09.3": datetime(2025, 4, 9),
        "2024-02-29T18:45": datetime(2024, 2, 29, 18, 45),
        "2025-04-09 18:45:07.12": datetime(2025, 4, 9, 18, 45, 7),
    }
    expected |= dict.fromkeys(
        [None, "Name", "42", "2025-04", "2025-02-30", "0000-01-01"]
    )
    expected |= {
        f"2025-04-09{tail}": None
        for tail in (" 24:00", " 10:00:60", " 18", ".1.2", "\n")
    }
    assert evaluate(cells.session_start, expected) == expected


def test_clean_title_strips_whitespace_and_trailing_asterisks(evaluate):
    expected = {
        "A **": "A",
        "A* *": "A*",
        "*A": "*A",
        "\xa0a  B*\t": "a  B",
        "*": "",
        None: "nan",
    }
    assert evaluate(cells.clean_title, expected) == expected


def test_word_and_trigram_sets_use_unicode_code_points(evaluate):
    words = {"Run, RUN 5k ½ Éa_b": ["5k", "b", "run", "éa"], "?!": []}
    assert evaluate(text.word_set, words) == words
    titles = ["", "ab", "A🏊b\ncd", "aaaaaa"]
    assert evaluate(lambda title: sort_array(text.trigram_set(title)), titles) == {
        title: sorted({title.lower()[i : i + 3] for i in range(len(title) - 2)})
        for title in titles
    }


def test_weekday_names_and_day_bits_support_pre_epoch_dates(evaluate):
    days = [date.fromordinal(date(1969, 10, 1).toordinal() + n) for n in range(200)]
    assert evaluate(dates.weekday_name, days, "date") == {
        day: f"{day:%A}" for day in days
    }
    bits = evaluate(
        lambda day: array(dates.day_block(day), dates.day_bit(day)), days, "date"
    )
    assert len(set(map(tuple, bits.values()))) == len(days)


def test_means_round_half_even_and_formatting_uses_exact_double_value(spark):
    ratios = [
        (total, count)
        for count in (3, 4, 20, 40, 200)
        for total in (*range(900), 48001)
    ]
    total, count = col("total"), col("count")
    actual = frame(spark, "total long, count long", ratios).select(
        display.mean_tenths(total, count), display.format_one_decimal(total / count)
    )
    assert tuples(actual) == [
        (round(Fraction(10 * t, c)), f"{t / c:.1f}") for t, c in ratios
    ]


def _parse_strict_json_object(candidate):
    def reject(constant):
        raise ValueError(constant)

    try:
        pairs = json.loads(
            candidate.strip(), object_pairs_hook=tuple, parse_constant=reject
        )
    except ValueError:
        return None
    if not isinstance(pairs, tuple):
        return None
    return [{"key": k, "value": v if isinstance(v, str) else None} for k, v in pairs]


def _find_json_object(reply):
    fence = re.search("```(?:json)?(.*?)```", reply, re.DOTALL)
    braces = reply[reply.find("{") : reply.rfind("}") + 1]
    candidates = {"whole": reply, "fence": fence[1] if fence else "", "braces": braces}
    for name, candidate in candidates.items():
        if (entries := _parse_strict_json_object(candidate)) is not None:
            return {"found_in": name, "entries": entries}
    return None
