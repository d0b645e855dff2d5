"""Test that queries match their SQL definitions, and that queries without one handle empty input."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from landloom import MissingInputError, queries
from landloom.queries.definitions import has_definition
from tests.support import assert_same_rows, run_reference_sql

QUERIES = queries.get_queries_by_name()
QUERIES_REQUIRING_SAMPLES = {
    "train_land_use_model",
    "feature_importance",
    "reloaded_model_predictions",
    "forest_tuning",
    "fully_grown_forest",
    "land_use_end_to_end",
    "custom_scheme_map",
    "publish_trained_map",
}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.fixture(scope="module")
def outcome(spark, request):
    """Yield a result lookup by query and dataset. Validates each query's schema, its plan and its write plans.

    Query planning uses only one core, so the queries for all selected tests are submitted concurrently.
    """
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
        assert_scalable_plan(result_df)
        return result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        pool = ThreadPoolExecutor(5)
        futures = {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        yield lambda name, folder: futures.pop((name, folder)).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(outcome, request, name, folder):
    expected = run_reference_sql(name, request.getfixturevalue(folder))
    assert_same_rows(outcome(name, folder), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_definition(name)])
def test_query_without_sql_definition_handles_empty_tables(outcome, name, folder):
    if name in QUERIES_REQUIRING_SAMPLES:
        with pytest.raises(MissingInputError):
            outcome(name, folder)
    else:
        assert outcome(name, folder).num_rows == (
            5 if name == "spatial_cross_validation" else 0
        )
