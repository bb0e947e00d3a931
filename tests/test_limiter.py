"""Sliding-window limiter boundaries and its agreement with a direct count."""

import random
import re

import pytest
from tidemark.plans import ingest


@pytest.mark.parametrize("job", [ingest.limited_clients_daily, ingest.admission_summary])
def test_no_task_of_a_report_sorts_many_attempts(spark, tmp_path, job):
    lines = 1_500_000
    spark.range(lines).selectExpr(
        "id seq", "timestamp_millis(id * 100) received_at", "cast(null as string) x_forwarded_for", "cast(id % 50 as string) remote_addr", "'{}' body"
    ).write.parquet(f"{tmp_path}/event_requests.parquet")
    plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    (dealt,) = re.findall(r"hashpartitioning\(client#\d+, _window_bucket#\d+L?, (\d+)\)", plan)
    assert lines / int(dealt) <= 100_000
