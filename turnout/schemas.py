"""Input table schemas, key columns and constants shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

TITLE_KEY = ("club_id", "session_name")
SERIES_KEY = ("club_id", "session_name", "session_day_of_week")
SESSION_KEY = ("club_id", "session_name", "session_date")
MEMBER_KEY = ("club_id", "member_name")
ATTENDANCE_KEY = ("club_id", "member_name", "session_name", "session_date")

# Categories shown in charts, in report order.
SPORTS = ("Swim", "Bike", "Run", "S&C")
# Fallback for titles without a valid category.
OTHER = "Other"
# Sentinel mapping target: keep the title unchanged and exclude it from future reviews.
SKIP = "__SKIP__"


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields appended."""
    return StructType([*schema, *make_schema(**fields)])


UPLOADS = make_schema(
    file_id=LONG,
    club_id=LONG,
    file_name=STRING,
    arrived_at=TIMESTAMP,
    file_bytes=BINARY,
)
LEDGER = make_schema(club_id=LONG, file_name=STRING)
SHEETS = make_schema(
    sheet_id=LONG, club_id=LONG, export_month=DATE, arrived_at=TIMESTAMP
)
SHEET_CELLS = make_schema(
    sheet_id=LONG, row_idx=INT, col_idx=INT, cell_type=STRING, cell_value=STRING
)
ATTENDANCE = make_schema(
    club_id=LONG,
    member_name=STRING,
    session_name=STRING,
    session_date=DATE,
    session_day_of_week=STRING,
    attended=LONG,
)
SESSIONS = make_schema(
    club_id=LONG,
    session_name=STRING,
    session_date=DATE,
    session_day_of_week=STRING,
    attended=LONG,
)
MAPPINGS = make_schema(
    club_id=LONG, raw_session_name=STRING, parsed_session_name=STRING
)
TYPES = make_schema(club_id=LONG, session_name=STRING, category=STRING)
MAPPING_LINES = StructType([*make_schema(line_id=LONG), *MAPPINGS])
TYPE_LINES = StructType([*make_schema(line_id=LONG), *TYPES])
REPLIES = make_schema(
    reply_id=LONG, club_id=LONG, topic=STRING, received_at=TIMESTAMP, reply_text=STRING
)
DECISIONS = make_schema(
    decision_id=LONG,
    reply_id=LONG,
    session_name=STRING,
    response=STRING,
    decided_at=TIMESTAMP,
)
REPORT_TITLES = make_schema(
    club_id=LONG, category=STRING, session_name=STRING, series_name=STRING
)
SAVED_VIEWS = make_schema(
    view_id=LONG,
    club_id=LONG,
    categories=ArrayType(STRING),
    start_date=DATE,
    end_date=DATE,
    series_picks=ArrayType(make_schema(category=STRING, series_label=STRING)),
    months_shown=INT,
)

TABLE_SCHEMAS = {
    "export_files": UPLOADS,
    "processed_files": LEDGER,
    "sheets": SHEETS,
    "sheet_cells": SHEET_CELLS,
    "attendance": ATTENDANCE,
    "session_counts": SESSIONS,
    "name_mappings": MAPPING_LINES,
    "session_types": TYPE_LINES,
    "suggestion_replies": REPLIES,
    "review_decisions": DECISIONS,
    "report_titles": REPORT_TITLES,
    "saved_views": SAVED_VIEWS,
}
