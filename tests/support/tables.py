"""Helpers for building small test tables and comparing results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.schemas import TABLE_SCHEMAS


def arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, schema, rows):
    """Create a DataFrame from tuples and a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(folder, **table_rows):
    """Write every input table as Parquet (empty by default) and return the folder path."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, table_rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(folder, statement):
    """Run a DuckDB statement against the folder's input tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))


def tuples(table):
    """Collect the rows of a DataFrame or Arrow table as a list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_rows(folder, name):
    return tuples(
        pq.read_table(f"{folder}/{name}.parquet", columns=TABLE_SCHEMAS[name].names)
    )


def _normalise_value(value):
    if isinstance(value, list):
        return tuple(value)
    # The offset keeps values with few decimal places away from rounding boundaries.
    return round(value + 3e-11, 8) if isinstance(value, float) else value


def to_multiset(rows):
    """Return the rows as a multiset, with floats rounded to eight decimal places."""
    rows = tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    return Counter(tuple(map(_normalise_value, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"surplus: {extra[:3]}; missing: {missing[:3]}"


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    assert_same_rows(actual, expected)
