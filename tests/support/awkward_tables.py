"""Small input tables in which nearly every row is an edge case.

All names, replies and corrupt files are synthetic. Values are sampled from short lists so that
key collisions, ties and duplicates occur far more often than in real data.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.tables import write_tables
from tests.support.workbook_writer import build_workbook

CLUBS = (1, 1, 1, 2, 3, 5)
LONG_TITLE = " ".join(f"word{number}" for number in range(14))
TITLES = (
    *(
        "Pool",
        "pool",
        "Pool!",
        "Pool ",
        "Pool Late",
        "Late Pool Extra",
        "Pool\xa0 Late",
    ),
    *(
        "Spin",
        "Spin (Mon)",
        "Spin*",
        'Run | "fast", A\\B',
        "Run\r\nslow",
        "Core\n",
        "🏊",
        "\uff21",
    ),
    *("Café", "Cafe\u0301", "", "nan", "NA", LONG_TITLE, f"{LONG_TITLE} again"),
)
MEMBERS = (
    "Ana",
    "ana",
    " Ana",
    "Bo",
    "Cy|",
    'D"e',
    "Éa",
    "\uff21",
    "🙂",
    "",
    "*attendance",
    "Zed",
)
CATEGORIES = (
    "Swim",
    "Swim",
    "Bike",
    "Run",
    "S&C",
    "Multisport",
    "swim",
    "Other",
    "NA",
    "",
    None,
)
MARKS = (
    *(None,) * 10,
    *(1,) * 10,
    *(
        0,
        2,
        1.9,
        -1.9,
        True,
        False,
        " 1 ",
        "x",
        "1d",
        "1,0",
        "1e1",
        ".5",
        "1e30",
        "\t1",
        "٣",
    ),
)
INVALID_DATE_HEADERS = (
    "2025",
    "2025-04",
    "2025-02-30",
    "2025-12-01 24:00",
    "2025-12-01\n",
    45992,
    None,
)
SESSION_DAYS = (
    date(2024, 12, 2),
    date(2025, 11, 3),
    *(date(2025, 12, d) for d in (1, 14, 15, 16)),
)
RESPONSES = (None, "", " \xa0", "s", " S\n", "s", "skip", " Pool ", "Bike", "__SKIP__")
REPLY_TEMPLATES = (
    *("@", " \n@\xa0", "```json\n@\n```", "See {this}: ```@```"),
    *("Here: @.", "@ @", "[@]", "x"),
)

FILE_NAMES = {
    1: (
        "b_{}_oct_25",
        "a_{}_oct_25",
        "{}_SEPT_25",
        "{}_sep_25",
        "{}_nov_25",
        "{}_nov_25",
    ),
    2: ("{}_nov_25", "{}_dec_24", "{}_dec_25", "~${}_dec_25", "old/{}_may_25"),
    3: ("{}_nov_25", "{}_june_25", "{}_nov_2025", "notes"),
    4: ("{}_oct_25", "{}_nov_25", "{}_dec_25", "{}_jan_25"),
    5: ("{}_oct_25", "{}_nov_25", "{}_nov_25", "{}_nov_25"),
    6: ("~$lock",),
    7: ("{}_nov_25",),
}
PROCESSED_FILES = (
    (1, "{}_sep_25"),
    (1, "{}_sept_25"),
    (3, "notes"),
    (5, "{}_oct_25"),
    (7, "{}_nov_25"),
)


def _file_name(pattern):
    return f"{pattern.format('club_attendance')}.xlsx"


def _random_timestamp(choice):
    return datetime(2025, choice((11, 12)), choice((1, 3, 16, 17)), choice((0, 9)))


def _random_grid(rng):
    choice = rng.choice
    start_times = [
        datetime.combine(choice(SESSION_DAYS), datetime.min.time()) for _ in range(14)
    ]
    date_formats = ("%F", "%F 08:30", "%FT18:00:59", "%F 07:00:00.1", None, None)
    headers = [
        start.strftime(fmt) if (fmt := choice(date_formats)) else start
        for start in start_times
    ]
    headers += [choice(INVALID_DATE_HEADERS), "Name"]
    titles = [
        choice((*TITLES[:3] * 4, *TITLES, None, "Pool**", "\u2003Pool* *"))
        for _ in headers
    ]
    names = [choice((*MEMBERS, None, 7)) for _ in range(9)] + ["*Attendance counts"]
    member_rows = [[1, name, *(choice(MARKS) for _ in headers)] for name in names]
    return [["No.", "Name", *headers], [None, "Ana", *titles], *member_rows]


def _encode_cell(value):
    if value is None:
        return "blank", None
    if isinstance(value, bool):
        return "boolean", str(int(value))
    return {str: "text", datetime: "datetime"}.get(type(value), "number"), str(value)


def _make_sheet_tables(rng):
    sheets, cells = [], []
    for sheet_id in range(-2, 22):
        if sheet_id != 20:
            month = date(2025, rng.choice((7, 9, 10, 11, 12)), 1)
            sheets.append(
                (sheet_id, rng.choice(CLUBS), month, _random_timestamp(rng.choice))
            )
        fixed_grids = {
            0: [],
            1: [["Name"], [], ["Ana"]],
            2: [["name", "2025-11-03"], [], ["Ana", 1]],
        }
        for row_idx, row in enumerate(fixed_grids.get(sheet_id, _random_grid(rng))):
            # Spread out one sheet's member row indices to simulate a very long export.
            row_idx *= 1000 if sheet_id == 3 and row_idx > 1 else 1
            row_cells = [
                (col_idx, v)
                for col_idx, v in enumerate(row)
                if v is not None or rng.random() < 0.1
            ]
            cells += [
                (sheet_id, row_idx, col_idx, *_encode_cell(value))
                for col_idx, value in row_cells
            ]
    return {"sheets": sheets, "sheet_cells": cells}


def _make_upload_tables(rng):
    malformed_files = {
        (4, "{}_oct_25"): b"",
        (4, "{}_nov_25"): build_workbook([["Name"], [], ["Ana"]]),
        (4, "{}_dec_25"): build_workbook([["Member", "2025-11-03"]]),
        (5, "{}_oct_25"): build_workbook(_random_grid(rng))[:400],
        (2, "{}_dec_24"): build_workbook([["Name", "2024-12-02"]]),
    }
    file_keys = [
        (club, name) for club, patterns in FILE_NAMES.items() for name in patterns
    ]
    rng.shuffle(file_keys)
    files = [
        (
            file_id,
            key[0],
            _file_name(key[1]),
            _random_timestamp(rng.choice),
            malformed_files.get(key, content),
        )
        for file_id, (key, content) in enumerate(
            (key, build_workbook(_random_grid(rng))) for key in file_keys
        )
    ]
    files.append(
        (
            99,
            2,
            "CLUB_ATTENDANCE_JAN_25.XLSX",
            _random_timestamp(rng.choice),
            b"plain text",
        )
    )
    processed_files = [
        (club, _file_name(name))
        for club, name in (*PROCESSED_FILES, *PROCESSED_FILES[:1], (8, "gone"))
    ]
    return {"export_files": files, "processed_files": processed_files}


def _make_history_tables(rng):
    choice = rng.choice

    def random_session(days):
        day = choice(days)
        return choice((*TITLES[:3] * 3, *TITLES, None)), day, day.strftime("%A")

    weekly_dates = [
        date(2025, 12, end) - timedelta(weeks=n) for end in (13, 15) for n in range(80)
    ]
    names = (*MEMBERS, None, "*Attendance counts")
    attendance = [
        (
            choice(CLUBS),
            choice(names),
            *random_session(days),
            choice((0, 0, 1, 1, 1, 2, -1)),
        )
        for days in [SESSION_DAYS] * 700 + [weekly_dates] * 500
    ]
    counts = [
        (choice(CLUBS), *random_session(weekly_dates), choice((0, 3, 4, 9, 12, 2500)))
        for _ in range(1500)
    ]
    counts = [row for row in counts if row[0] != 2 or row[2] < date(2025, 8, 9)]
    return {
        "attendance": attendance + attendance[:60],
        "session_counts": counts + counts[:90],
    }


def _make_lookup_tables(rng):
    choice = rng.choice
    titles = (*TITLES, None)
    targets = (*TITLES, None, "__SKIP__", "__SKIP__", "Elsewhere")
    types = [
        (line, choice(CLUBS), choice(titles), choice(CATEGORIES)) for line in range(60)
    ]
    report_titles = [
        (
            club,
            choice((category or "Run",) * 4 + ("Swim",)),
            title,
            choice(("All", "Some", None)),
        )
        for _, club, title, category in types * 2
        if title is not None
    ]
    mappings = [
        (line, choice(CLUBS), choice(titles), choice(targets)) for line in range(45)
    ]
    return {
        "name_mappings": mappings,
        "session_types": types,
        "report_titles": report_titles,
    }


def _make_review_tables(rng):
    choice = rng.choice
    replies = [(0, 1, "name", _random_timestamp(choice), None)]
    decisions = []
    for reply_id in range(1, 40):
        topic = choice(("name", "name", "category", "category", "other"))
        values = (*(TITLES if topic == "name" else CATEGORIES), 3, {"a": "b"})
        reply_titles = [choice(TITLES) for _ in range(rng.randrange(5))]
        body = ", ".join(
            f"{json.dumps(title)}: {json.dumps(choice(values))}"
            for title in reply_titles
        )
        text = choice(REPLY_TEMPLATES).replace(
            "@", "{" + body + choice(("}",) * 8 + (",}", ""))
        )
        replies.append(
            (reply_id, choice(CLUBS), topic, _random_timestamp(choice), text)
        )
        for title in [*reply_titles, *reply_titles, "Never suggested"]:
            if rng.random() < 0.6:
                decisions.append(
                    (reply_id, title, choice(RESPONSES), _random_timestamp(choice))
                )
    rng.shuffle(decisions)
    decision_rows = [
        (decision_id, *decision) for decision_id, decision in enumerate(decisions)
    ]
    return {"suggestion_replies": replies, "review_decisions": decision_rows}


def _make_view_tables(rng):
    choice = rng.choice
    days = (None, date(2024, 9, 14), date(2025, 3, 10), date(2025, 12, 13))
    labels = [f"{title} ({day})" for title in TITLES for day in ("Monday", "Saturday")]
    views = []
    for view_id in range(30):
        sport = choice(CATEGORIES)
        series = [
            (sport, choice((*labels, None))) for _ in range(choice((0, 1, 30)))
        ] + [None]
        categories = choice(
            (None, None, [], [None], *(rng.sample(CATEGORIES, 6) for _ in range(4)))
        )
        window = choice((None, 2, 3, 6, 12, 13))
        club = choice((*CLUBS, 9))
        start, end = choice(days), choice(days)
        views.append(
            (view_id, club, categories, start, end, choice((None, series)), window)
        )
    return {"saved_views": views}


def write_edge_case_tables(folder, seed=7):
    """Write all edge-case input tables to the folder and return its path."""
    rng, tables = random.Random(seed), {}
    for make_tables in (
        _make_sheet_tables,
        _make_upload_tables,
        _make_history_tables,
        _make_lookup_tables,
        _make_review_tables,
        _make_view_tables,
    ):
        tables |= make_tables(rng)
    return write_tables(folder, **tables)
