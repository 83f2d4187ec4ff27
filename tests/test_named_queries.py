"""Check named queries on typical, edge-case and empty tables for SQL parity and scalable plans."""

from __future__ import annotations

import functools
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from closequarters.catalog import get_queries
from closequarters.plans import sql
from closequarters.plans.inputs import Inputs
from tests.comparison import assert_same_rows, run_sql

SQL_QUERY_NAMES = {path.stem for path in Path(sql.__file__).parent.glob("*.sql")}

# For model queries, the reference SQL can reproduce the examples and labels but not the predictions.
EXAMPLES = {
    "position_forecast": "forecast_examples",
    "vessel_role_classifier": "role_labels",
    "incident_risk_scores": "danger_labels",
}

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def assert_scalable(df: DataFrame) -> None:
    assert not UNSCALABLE_OPERATORS.search(
        df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module")
def queries():
    """Yield the named queries with shared upstream steps cached and a plan check on every write."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        for method_name in ("search", "staged_fixes"):
            patch.setattr(
                Inputs, method_name, functools.cache(getattr(Inputs, method_name))
            )
        yield get_queries()


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["month", "awkward", "empty"])
@pytest.mark.parametrize("name", get_queries())
def test_query_is_scalable_and_matches_reference_sql(
    spark, queries, folders, name, tables
):
    result_df = queries[name](spark, folders[tables])
    assert_scalable(result_df)
    actual = result_df.toArrow()
    if tables == "month":
        assert actual.num_rows
    if name in SQL_QUERY_NAMES:
        assert_same_rows(actual, run_sql(sql.build_query(name), folders[tables]))
    if name in EXAMPLES:
        examples = run_sql(sql.build_query(EXAMPLES[name]), folders[tables])
        assert_same_rows(actual.select(examples.column_names), examples)


@pytest.mark.parametrize(
    "query",
    [
        "SELECT rank() OVER (ORDER BY -id) FROM range(9)",
        "SELECT * FROM range(9), range(9)",
    ],
)
def test_plan_check_rejects_global_windows_and_cross_joins(spark, query):
    with pytest.raises(AssertionError):
        assert_scalable(spark.sql(query))
