"""Physical plans: filters reach the scan, no pair-producing joins, no Python in batch operators."""

import pytest

from tidemark.plans import ingest, quality, series


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job", [series.series_hourly, series.series_daily, series.dashboard_summary])
def test_tiers_push_time_filters(spark, folder, job):
    df = job(spark, folder)
    text = plan_of(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text
    assert "PushedFilters: [IsNotNull(bucket_time), GreaterThanOrEqual(bucket_time" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize(
    "job",
    [
        ingest.classify_events, ingest.rate_limit, ingest.rate_limit_custom, ingest.parse_events,
        series.series_hourly, series.dense_series_hourly, quality.rollup_drift_hourly,
        
    ],
)
def test_no_python_and_no_pair_joins(spark, folder, job):
    text = plan_of(job(spark, folder))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin", "CartesianProduct"):
        assert banned not in text


def test_classification_shuffles_once(spark, folder):
    text = plan_of(ingest.classify_events(spark, folder))
    assert text.count("Exchange") == 1
    assert "REPARTITION_BY_NUM" in text


def test_store_tables_prune_partitions(spark, data_root, tmp_path):
    from tidemark.plans import maintenance as M

    es = M.EventStore(spark, str(tmp_path / "store")).seed(f"{data_root}/sf0.001")
    text = plan_of(series.series_hourly(spark, es.root))
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "PartitionFilters: [isnotnull(bucket_month" in text
    plain = sorted(map(tuple, series.series_hourly(spark, f"{data_root}/sf0.001").collect()))
    assert sorted(map(tuple, series.series_hourly(spark, es.root).collect())) == plain


def test_only_differing_texts_of_one_moment_are_respelled(spark, folder):
    """The Python step of the repeat search reads nothing but the filtered texts."""
    below = plan_of(quality.repeated_events(spark, folder)).split("ArrowEvalPython")[1:]
    assert len(below) == 1 and "_texts#" in below[0].split("Window")[0].split("Filter")[1] and "> 1" in below[0].split("Window")[0]
