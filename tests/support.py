"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.queries.definitions import load_sql_definition
from landloom.sources.namespace import create_literal_df

NAN, INF = math.nan, math.inf


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts using the declared table schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def frame(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def store(namespace, table, rows, part="all"):
    """Write the rows as a Parquet part file of a table in the namespace."""
    table_dir = Path(namespace.path(table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows),
        table_dir / f"{part}.parquet",
    )


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_column_function(spark, function, data_type, values):
    """Apply a column function to each value and return the results."""
    df = create_literal_df(spark, [(value,) for value in values], f"given {data_type}")
    return df.select(function("given")).toArrow().column(0).to_pylist()


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def find_connected_components(nodes, get_neighbours):
    """Return the connected components as sets of nodes, using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component += discovered
        components.append(set(component))
    return components


def assert_quantile(estimate, values, quantile, slack):
    """Assert that a quantile estimate has a rank error within ``slack``, or is null if there are no values."""
    if not values:
        assert estimate is None
        return
    sorted_values, count = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - slack) * count))
    max_rank = math.ceil((quantile + slack) * count) + 1
    assert (
        sorted_values[min_rank - 1]
        <= estimate
        <= sorted_values[min(count, max_rank) - 1]
    )


def run_reference_sql(query_name, data_dir):
    """Run a query's SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains none.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(load_sql_definition(query_name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have equivalent schemas and rows in any order, comparing floats to nine digits."""
    assert [_normalize_field(field) for field in actual.schema] == [
        _normalize_field(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    for field, actual_col, expected_col in zip(
        schema, _sort_rows(actual.cast(schema)), _sort_rows(expected.cast(schema))
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def _normalize_field(field):
    """Return a field's name and type, ignoring integer width and time zone, which differ between engines."""
    if (
        pa.types.is_integer(field.type)
        or pa.types.is_decimal(field.type)
        and field.type.scale == 0
    ):
        return field.name, "integer"
    return field.name, (
        "instant"
        if pa.types.is_timestamp(field.type)
        else str(field.type).removeprefix("large_")
    )


def _sort_rows(table):
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.cast(pc.add(column, 1e-3), pa.float32(), safe=False)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    ).columns
