"""Pack member-level rows into arrays (bundles) to reduce the cost of joins and shuffles.

A bundle is a single row with one element per source row in each array column. Its scalar columns
are shared by all source rows. Transformations that use only the scalar columns behave the same on
bundles as on the source rows, with far less I/O, time and memory. Rows without array columns are
treated as ordinary, unbundled rows.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, get, posexplode_outer
from pyspark.sql.types import ArrayType, StructField, StructType

from turnout.cluster.skew import range_partition

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUFFERED_BATCHES = 16


def _array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def _bundle_batches(
    batches: Iterator[pa.RecordBatch], key: list[str], others: list[str]
) -> Iterator[pa.RecordBatch]:
    while buffer := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        grouped = pa.Table.from_batches(buffer).group_by(key, use_threads=False)
        aggregated = grouped.aggregate([(name, "list") for name in others])
        aggregated = aggregated.select([*key, *(f"{name}_list" for name in others)])
        sorted_table = aggregated.sort_by([(name, "ascending") for name in key])
        yield from sorted_table.rename_columns([*key, *others]).to_batches()


def bundle(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Bundle rows by key within each partition. Already bundled input is returned unchanged.

    There is no shuffle and each task buffers only a few batches, so a key may span several bundles.
    """
    if _array_columns(df):
        return df
    types = {field.name: field.dataType for field in df.schema}
    value_cols = [name for name in types if name not in key]
    fields = [StructField(name, types[name]) for name in key]
    fields += [StructField(name, ArrayType(types[name])) for name in value_cols]
    bundle_partition = partial(_bundle_batches, key=list(key), others=value_cols)
    return df.mapInArrow(bundle_partition, StructType(fields))


def _explode(df: DataFrame, explode_col: str) -> DataFrame:
    """Explode ``explode_col`` and take the element at the same position from every other array."""
    # A non-outer explode makes Spark recompute the whole array just to check whether it is empty.
    exploded_df = df.select(
        "*", posexplode_outer(explode_col).alias("_place", "_element")
    )
    elements = {name: get(name, "_place") for name in _array_columns(df)}
    return (
        exploded_df.filter("_place is not null")
        .withColumns(elements)
        .select(df.columns)
    )


def unbundle(df: DataFrame) -> DataFrame:
    """Explode bundles into their source rows without repartitioning."""
    array_cols = _array_columns(df)
    return _explode(df, array_cols[0]) if array_cols else df


def unbundle_range_partitioned(
    dfs: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Union, range-partition and unbundle ``dfs`` so grouping by key needs no further shuffle.

    Rows are shuffled while still bundled, on the key columns that are not arrays in any input. The
    bundled inputs must share at least one array column. Missing columns are filled with nulls.
    """
    cols_per_df = [_array_columns(df) for df in dfs]
    array_cols = list(dict.fromkeys(chain(*cols_per_df)))
    union_all = partial(
        reduce, lambda acc, df: acc.unionByName(df, allowMissingColumns=True)
    )
    if not array_cols:
        return range_partition(union_all(dfs), key)
    shared_col = next(
        c for c in array_cols if all(c in cols for cols in cols_per_df if cols)
    )

    def align_schema(df: DataFrame, cols: list[str]) -> DataFrame:
        """Align ``df`` for the union, keeping scalars separate to shuffle them once per bundle."""
        aliases = {c: f"_whole_{c}" for c in array_cols if c not in (*cols, shared_col)}
        return (
            df if cols else df.withColumn(shared_col, array(shared_col))
        ).withColumnsRenamed(aliases)

    union_df = union_all(map(align_schema, dfs, cols_per_df))
    flat_df = _explode(
        range_partition(union_df, [c for c in key if c not in array_cols]), shared_col
    )
    scalar_aliases = {
        c: f"_whole_{c}" for c in array_cols if f"_whole_{c}" in union_df.columns
    }
    coalesced_cols = {c: coalesce(c, alias) for c, alias in scalar_aliases.items()}
    return flat_df.withColumns(coalesced_cols).drop(*scalar_aliases.values())
