"""Each batch job against its DuckDB statement, on the sf0.01 and odd tables."""

import pytest

from hashline.plans import jobs
from hashline.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (jobs.tokenize, ref.POST_WORDS),
    (jobs.extract_hashtags, ref.HASHTAG_MENTIONS),
    (jobs.count_by_date, ref.DAILY_MENTION_COUNTS),
    (jobs.hourly_mention_counts, ref.HOURLY_MENTION_COUNTS),
    (jobs.complete_hours, ref.COMPLETE_HOUR_POSTS),
    (jobs.daily_rollup, ref.DAILY_BATCH_TOTALS),
    (jobs.period_rollup, ref.WEEKLY_BATCH_TOTALS),
    (jobs.period_rollup_hours, ref.SIX_HOUR_BATCH_TOTALS),
    (jobs.period_total, ref.BATCH_RANGE_TOTALS),
    (jobs.batch_point_filter, ref.BATCH_ROWS_OF_TAG),
    (jobs.lambda_merge, ref.MERGED_DAILY_TIMELINE),
    (jobs.lambda_merge_hourly, ref.HOUR_MERGED_DAILY_TIMELINE),
    (jobs.hourly_timelines, ref.MERGED_HOURLY_TIMELINE),
    (jobs.daily_top_hashtags, ref.DAILY_TOP_HASHTAGS),
    (jobs.answer_from_timelines, ref.REQUEST_ANSWERS),
    (jobs.trailing_timeline, ref.TRAILING_MERGED_DAYS),
    (jobs.weekly_timelines, ref.WEEKLY_MERGED_TOTALS),
    (jobs.view_disagreements, ref.DISAGREEING_DAYS),
    (jobs.sorted_timelines, ref.MERGED_TIMELINE_JSON),
    (jobs.lambda_merge_retained, ref.RETAINED_MERGE),
    (jobs.request_keys, ref.REQUEST_KEYS),
    (jobs.speed_lookup, ref.LIVE_LOOKUP),
    (jobs.batch_lookup, ref.BATCH_LOOKUP),
    (jobs.answer_requests, ref.REQUEST_ANSWERS),
    (jobs.answers_at_receipt, ref.ANSWERS_AT_RECEIPT),
    (jobs.batch_view_failsoft, ref.LIVE_ONLY_ANSWERS),
    (jobs.request_responses, ref.REQUEST_REPLIES),
    (jobs.project_result, ref.CALL_ANSWERS),
    (jobs.recent_answers, ref.RECENT_REQUEST_ANSWERS),
    (jobs.hourly_counts_load, ref.GOOD_COUNT_LINES),
    (jobs.batch_view_build, ref.STORED_BATCH_VIEW),
    (jobs.batch_view_publish, ref.LOADED_BATCH_VIEW),
    (jobs.batch_view_load, ref.LOADED_BATCH_VIEW),
    (jobs.batch_view_rebuild, ref.REBUILT_BATCH_VIEW),
    (jobs.late_posts_recount, ref.LATE_POST_CORRECTIONS),
    (jobs.range_totals, ref.TEN_DAYS_BEFORE_REQUESTS),
    (jobs.answers_by_pair, ref.ANSWERS_BY_VIEW_PAIR),
    (jobs.related_hashtags, ref.RELATED_HASHTAGS),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_sf001(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck_over(sf01), sql)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_over(odd), sql)
