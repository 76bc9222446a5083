"""Physical plans: no Python UDFs, filters reach the scan, columns are pruned."""

import pytest

from marquee.plans import jobs


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def sf001(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", ["clean_catalog", "enrich_left", "rating_summary", "rejected_catalog_rows",
                                  "approx_distinct_raters", "cpi_extract", "period_change_calendar"])
def test_no_python_udf(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_run_filter_reaches_scan(spark, sf001):
    plan = _plan(jobs.clean_catalog(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(batch_id,run_2024-03-01)" in pushed[0]


def test_rating_columns_are_pruned(spark, sf001):
    plan = _plan(jobs.rating_summary(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_rating_aggregate_is_partial(spark, sf001):
    plan = _plan(jobs.rating_summary(spark, sf001))
    assert "partial_avg" in plan and "partial_count" in plan
