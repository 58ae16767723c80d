"""Physical plans of the jobs over small Parquet tables written here.

The rows are made up for the test; what is checked is the plan Spark picks:
filters reach the Parquet scan, scans read only the columns a job needs,
no Python evaluation node appears, and the bucketed batch view is rolled up
without a shuffle.
"""

import contextlib
import datetime as dt
import io
import os
import uuid

import pytest

from hashline import schemas
from hashline.operators import counts
from hashline.plans import jobs, views

UTC = dt.timezone.utc
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def tables_dir(spark, scratch):
    path = os.path.join(scratch, f"plan-tables-{uuid.uuid4().hex[:8]}")
    t = dt.datetime(2024, 3, 20, 10, tzinfo=UTC)
    spark.createDataFrame(
        [(1, t, t, "20240320", 1, "#a #b"), (2, t, t, "20240320", 2, "#a")], schemas.POSTS
    ).write.parquet(os.path.join(path, "posts.parquet"))
    spark.createDataFrame(
        [("hour", "2024032009", 3, "a"), ("hour", "2024031009", 1, "b")], schemas.BATCH_VIEW
    ).write.parquet(os.path.join(path, "hourly_counts.parquet"))
    spark.createDataFrame([(1, t, "a b")], schemas.REQUESTS).write.parquet(
        os.path.join(path, "requests.parquet")
    )
    return path


def plan_of(df) -> str:
    """The physical plan text that ``explain()`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.mark.parametrize(
    "job",
    [jobs.count_by_date, jobs.hourly_mention_counts, jobs.lambda_merge, jobs.answer_requests,
     jobs.sorted_timelines, jobs.request_responses, jobs.period_rollup, jobs.trailing_timeline],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_counting_reads_only_the_needed_post_columns(spark, tables_dir):
    plan = plan_of(jobs.count_by_date(spark, tables_dir))
    [scan] = scans(plan)
    assert "ReadSchema: struct<post_id:bigint,ts:timestamp,tweet:string>" in scan


def test_point_lookup_pushes_the_tag_to_the_scan(spark, tables_dir):
    [scan] = scans(plan_of(jobs.batch_point_filter(spark, tables_dir, "a")))
    assert "EqualTo(hashtag,a)" in scan


def test_complete_hours_push_the_time_cut(spark, tables_dir):
    [scan] = scans(plan_of(jobs.complete_hours(spark, tables_dir)))
    assert "LessThan(ts," in scan


def test_trailing_window_reaches_both_scans(spark, tables_dir):
    plan = plan_of(jobs.trailing_timeline(spark, tables_dir))
    post_scan = [s for s in scans(plan) if "tweet" in s]
    batch_scan = [s for s in scans(plan) if "hashtag" in s and "tweet" not in s]
    assert post_scan and all("GreaterThanOrEqual(ts," in s and "LessThan(ts," in s for s in post_scan)
    assert batch_scan and all("GreaterThanOrEqual(date," in s and "LessThan(date," in s for s in batch_scan)


def test_requested_tags_filter_posts_before_copy_removal(spark, tables_dir):
    lines = plan_of(jobs.speed_lookup(spark, tables_dir)).splitlines()
    # Children print below their parent: the semi join on requested tags must
    # come after (under) the aggregate that removes copies of mentions.
    copy_removal = min(i for i, line in enumerate(lines) if "HashAggregate(keys=[post_id" in line)
    assert any("LeftSemi" in line for line in lines[copy_removal:])


def test_one_call_pushes_its_tags_to_the_batch_scan(spark, tables_dir):
    plan = plan_of(jobs.project_result(spark, tables_dir, "a"))
    batch_scan = [s for s in scans(plan) if "hashtag" in s and "tweet" not in s]
    post_scan = [s for s in scans(plan) if "tweet" in s]
    assert batch_scan and all("EqualTo(hashtag,a)" in s or "In(hashtag" in s for s in batch_scan)
    assert post_scan and all("StringContains(tweet,#a)" in s for s in post_scan)


def test_bucketed_batch_view_rolls_up_without_a_shuffle(spark, tables_dir):
    view = jobs.batch_view_build(spark, tables_dir, buckets=4)
    plan = plan_of(views.batch_daily(view))
    assert "Exchange" not in plan
    assert "SelectedBucketsCount: 4 out of 4" in plan


def test_hour_merge_shuffles_three_times(spark, tables_dir):
    plan = plan_of(jobs.hourly_timelines(spark, tables_dir))
    assert plan.count("Exchange hashpartitioning") == 3


def test_a_stored_timeline_is_read_from_its_bucket_alone(spark, scratch):
    rows = spark.createDataFrame([(f"t{i}", "{}") for i in range(50)], "hashtag string, result string")
    table = jobs.store_by_hashtag(rows, scratch, "timelines_of_test", buckets=8)
    shown = "spark.sql.sources.bucketing.autoBucketedScan.enabled"  # else the plan leaves the count out
    spark.conf.set(shown, "false")
    try:
        assert "SelectedBucketsCount: 1 out of 8" in plan_of(spark.table(table).where("hashtag = 't7'"))
    finally:
        spark.conf.unset(shown)


def test_rollups_keep_totals(spark, tables_dir):
    hourly = spark.read.parquet(os.path.join(tables_dir, "hourly_counts.parquet"))
    total = 4
    for unit in counts.PERIOD_UNITS:
        assert counts.period_rollup(hourly, unit).groupBy().sum("cnt").first()[0] == total
    assert counts.daily_rollup(hourly).groupBy().sum("cnt").first()[0] == total
    assert counts.period_rollup_hours(hourly, 5).groupBy().sum("cnt").first()[0] == total
