"""The counting, merging and answering rules on small rows built here.

Every post, count row and request below is made up for the test. Each case
holds the odd rows the rule is about (copies, nulls, lone ``#``, malformed
hours, repeated keys) next to ordinary ones, and the expected result is
written out by hand or computed by a brute-force Python count.
"""

import collections
import datetime as dt
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from hashline import schemas
from hashline.functions.timefmt import is_valid_hour, utc_day, utc_hour
from hashline.operators import counts, extract, merge
from hashline.operators import requests as req
from hashline.operators.timelines import sorted_timelines
from hashline.plans import jobs, views
from hashline.sources import batch_view, count_files

UTC = dt.timezone.utc


def ts(day: int, hour: int = 12, minute: int = 0, month: int = 3) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute, tzinfo=UTC)


def posts_df(spark, rows):
    """Posts from ``(post_id, ts, tweet)``; the other columns are filled in."""
    full = [(pid, t, t, None, 7, text) for pid, t, text in rows]
    return spark.createDataFrame(full, schemas.POSTS)


def hourly_df(spark, rows):
    """Batch rows from ``(date, count, hashtag)``."""
    return spark.createDataFrame([("hour", d, c, h) for d, c, h in rows], schemas.BATCH_VIEW)


def daily_df(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_COUNTS)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


# Words and mentions ----------------------------------------------------------

def test_words_split_on_single_spaces_keeping_positions(spark):
    p = posts_df(spark, [
        (1, ts(4), "  a  b\tc "),
        (2, ts(4), None),
        (3, ts(4), ""),
    ])
    got = as_set(extract.tokenize_posts(p))
    assert got == [(1, 2, "a"), (1, 4, "b\tc")]


def test_hashtag_rules_keep_the_word_as_written(spark):
    p = posts_df(spark, [(1, ts(4), "#a ##b a#b # #B! x #a")])
    got = as_set(extract.extract_hashtags(p).select("pos", "hashtag"))
    assert got == [(0, "a"), (1, "#b"), (3, ""), (4, "B!"), (6, "a")]


def test_copies_of_a_post_count_once_and_repeats_in_a_post_twice(spark):
    text = "#x #x #y"
    p = posts_df(spark, [(1, ts(4), text), (1, ts(4), text), (1, ts(4), text), (2, ts(5), "#x")])
    got = as_set(views.speed_daily(p))
    assert got == [("x", "20240304", 2), ("x", "20240305", 1), ("y", "20240304", 1)]


def test_days_and_hours_are_utc_in_any_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    late = dt.datetime(2024, 3, 10, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(late,)], "ts TIMESTAMP")
    row = df.select(utc_day(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).first()
    assert (row.d, row.h) == ("20240310", "2024031023")


def test_daily_counts_equal_a_brute_force_count(spark):
    texts = ["#a #b", "#a", "x #a #a", "#b #c", "#", "no tags", None, "#C #c"]
    rows = [(i, ts(4 + i % 3, hour=i % 24), t) for i, t in enumerate(texts)]
    rows += rows[:3]  # redelivered copies
    want = collections.Counter()
    for pid, t, text in {r[0]: r for r in rows}.values():
        for w in (text or "").split(" "):
            if w.startswith("#"):
                want[(w[1:], t.strftime("%Y%m%d"))] += 1
    got = {(h, d): c for h, d, c in views.speed_daily(posts_df(spark, rows)).collect()}
    assert got == dict(want)


def test_hourly_counts_equal_a_brute_force_count(spark):
    rows = [(i, ts(4, hour=i % 5, minute=i), "#a #b" if i % 2 else "#a") for i in range(20)]
    want = collections.Counter()
    for _, t, text in rows:
        for w in text.split(" "):
            want[(w[1:], t.strftime("%Y%m%d%H"))] += 1
    got = {(h, d): c for h, d, c in counts.hourly_mention_counts(extract.unique_mentions(posts_df(spark, rows))).collect()}
    assert got == dict(want)


def test_complete_hours_keep_posts_before_the_current_hour(spark):
    p = posts_df(spark, [(1, ts(4, 7, 59), "#a"), (2, ts(4, 8, 0), "#a"), (3, ts(4, 8, 29), "#a")])
    got = counts.complete_hours(p, dt.datetime(2024, 3, 4, 8, 30, tzinfo=UTC))
    assert [r.post_id for r in got.collect()] == [1]


# Partial counts ---------------------------------------------------------------

def test_partial_counts_add_on_shared_keys(spark):
    a = daily_df(spark, [("x", "20240304", 2), ("y", "20240304", 1)])
    b = daily_df(spark, [("x", "20240304", 3), ("x", "20240305", 1)])
    assert as_set(counts.merge_partial_counts(a, b)) == [
        ("x", "20240304", 5), ("x", "20240305", 1), ("y", "20240304", 1)
    ]


def test_partial_counts_have_the_empty_table_as_identity_and_any_order(spark):
    a = daily_df(spark, [("x", "20240304", 2)])
    b = daily_df(spark, [("x", "20240304", 3), ("z", "20240306", 4)])
    c = daily_df(spark, [("z", "20240306", 1)])
    empty = daily_df(spark, [])
    assert as_set(counts.merge_partial_counts(a, empty)) == as_set(a)
    left = counts.merge_partial_counts(counts.merge_partial_counts(a, b), c)
    right = counts.merge_partial_counts(c, counts.merge_partial_counts(b, a))
    assert as_set(left) == as_set(right) == [("x", "20240304", 5), ("z", "20240306", 5)]


# Batch roll-ups ------------------------------------------------------------------

def test_hour_validation(spark):
    cases = ["2024030400", "2024030423", "2024030424", "2024023012", "20240304", "202403041200",
             "", "2024-03-04 00", None, "２０２４０３０４００"]
    df = spark.createDataFrame([(c,) for c in cases], "d STRING")
    got = [r.ok for r in df.select(is_valid_hour(F.col("d")).alias("ok")).collect()]
    assert [bool(g) for g in got] == [True, True, False, False, False, False, False, False, False, False]


def test_daily_rollup_skips_unusable_rows_and_sums_copies(spark):
    h = hourly_df(spark, [
        ("2024030401", 3, "a"), ("2024030401", 3, "a"), ("2024030402", 0, "a"),
        ("2024030423", 2, "a"), ("2024030500", 1, "a"),
        ("20240304", 9, "a"), ("2024-03-04 01", 9, "a"), ("2024030401", None, "a"),
        ("2024030401", 4, None), ("2024030401", 5, ""),
    ])
    assert as_set(counts.daily_rollup(h)) == [("", "20240304", 5), ("a", "20240304", 8), ("a", "20240305", 1)]


def test_period_rollup_weeks_start_on_monday(spark):
    h = hourly_df(spark, [("2024031000", 1, "a"), ("2024031100", 2, "a"), ("2024031723", 4, "a")])
    assert as_set(counts.period_rollup(h, "week")) == [("a", "2024030400", 1), ("a", "2024031100", 6)]
    assert as_set(counts.period_rollup(h, "month")) == [("a", "2024030100", 7)]
    with pytest.raises(ValueError):
        counts.period_rollup(h, "fortnight")


def test_period_rollup_hours_align_to_midnight(spark):
    h = hourly_df(spark, [("2024031005", 1, "a"), ("2024031006", 2, "a"), ("2024031123", 4, "a")])
    assert as_set(counts.period_rollup_hours(h, 6)) == [
        ("a", "2024031000", 1), ("a", "2024031006", 2), ("a", "2024031118", 4)
    ]


def test_period_total_is_half_open(spark):
    h = hourly_df(spark, [("2024031005", 1, "a"), ("2024031006", 2, "a"), ("2024031007", 4, "a")])
    got = counts.period_total(h, dt.datetime(2024, 3, 10, 5), dt.datetime(2024, 3, 10, 7))
    assert as_set(got) == [("a", 3)]


def test_point_filter_takes_the_tag_as_a_value(spark):
    h = hourly_df(spark, [("2024031005", 1, "o'neil"), ("2024031005", 2, "o"), ("2024031005", 3, "O'Neil")])
    assert as_set(counts.batch_point_filter(h, "o'neil").select("count")) == [(1,)]


# Merging the views ---------------------------------------------------------------

def test_batch_replaces_live_per_day_even_when_smaller_or_zero(spark):
    batch = daily_df(spark, [("a", "20240304", 0), ("a", "20240305", 1), ("b", "20240304", 7)])
    live = daily_df(spark, [("a", "20240304", 9), ("a", "20240305", 9), ("a", "20240306", 2), ("c", "20240304", 3)])
    assert as_set(merge.lambda_merge(batch, live)) == [
        ("a", "20240304", 0), ("a", "20240305", 1), ("a", "20240306", 2),
        ("b", "20240304", 7), ("c", "20240304", 3),
    ]


def test_hour_merge_keeps_live_hours_a_partial_batch_day_lacks(spark):
    batch = spark.createDataFrame([("a", "2024030400", 5)], schemas.HOURLY_COUNTS)
    live = spark.createDataFrame([("a", "2024030400", 9), ("a", "2024030401", 2)], schemas.HOURLY_COUNTS)
    assert as_set(merge.lambda_merge_hourly(batch, live)) == [("a", "20240304", 7)]
    day_batch = merge.lambda_merge(counts.hourly_to_days(batch), counts.hourly_to_days(live))
    assert as_set(day_batch) == [("a", "20240304", 5)]


def test_null_batch_counts_fall_back_to_live(spark):
    h = hourly_df(spark, [("2024030401", None, "a")])
    live = daily_df(spark, [("a", "20240304", 4)])
    assert as_set(merge.lambda_merge(counts.daily_rollup(h), live)) == [("a", "20240304", 4)]


def test_trailing_window_and_disagreements(spark):
    merged = daily_df(spark, [("a", "20240320", 1), ("a", "20240321", 2), ("a", "20240330", 3), ("a", "20240331", 4)])
    got = merge.trailing_timeline(merged, dt.date(2024, 3, 31), 10)
    assert as_set(got) == [("a", "20240330", 3), ("a", "20240331", 4)]
    batch = daily_df(spark, [("a", "20240304", 1), ("a", "20240305", 2)])
    live = daily_df(spark, [("a", "20240304", 1), ("a", "20240305", 3), ("a", "20240306", 5)])
    assert as_set(merge.view_disagreements(batch, live)) == [("a", "20240305", 2, 3)]


def test_timelines_are_sorted_json_objects(spark):
    merged = daily_df(spark, [("a", "20240310", 3), ("a", "20240302", 1), ("a", "20240305", 0), ("b", "20240301", 2)])
    got = dict(sorted_timelines(merged).collect())
    assert got == {"a": '{"20240302":1,"20240305":0,"20240310":3}', "b": '{"20240301":2}'}
    assert list(json.loads(got["a"])) == ["20240302", "20240305", "20240310"]


# Requests -------------------------------------------------------------------------

def requests_df(spark, rows):
    return spark.createDataFrame([(i, None, a) for i, a in rows], schemas.REQUESTS)


def test_request_keys_keep_repeats_marks_and_positions(spark):
    r = requests_df(spark, [(1, "a  #b a"), (1, "a  #b a"), (2, None), (3, "")])
    assert as_set(req.request_keys(r)) == [(1, 0, "a"), (1, 2, "#b"), (1, 3, "a")]


def test_answers_merge_views_and_give_unknown_tags_an_empty_timeline(spark):
    r = requests_df(spark, [(1, "a zz a"), (2, "b")])
    keys = req.request_keys(r)
    batch = daily_df(spark, [("a", "20240304", 1), ("b", "20240305", 0)])
    live = daily_df(spark, [("a", "20240304", 5), ("a", "20240306", 2), ("b", "20240305", 4)])
    got = as_set(req.answer_requests(keys, batch, live))
    a = '{"20240304":1,"20240306":2}'
    assert got == [(1, 0, "a", a), (1, 1, "zz", "{}"), (1, 2, "a", a), (2, 0, "b", '{"20240305":0}')]
    replies = dict(req.request_responses(r, req.answer_requests(keys, batch, live)).collect())
    assert replies == {1: [a, "{}", a], 2: ['{"20240305":0}']}


def test_requests_without_keys_get_an_empty_reply(spark):
    r = requests_df(spark, [(5, None), (6, "   ")])
    keys = req.request_keys(r)
    empty = daily_df(spark, [])
    replies = dict(req.request_responses(r, req.answer_requests(keys, empty, empty)).collect())
    assert replies == {5: [], 6: []}


def test_lookup_gives_one_null_row_for_an_unknown_key(spark):
    keys = req.request_keys(requests_df(spark, [(1, "a q")]))
    daily = daily_df(spark, [("a", "20240304", 1), ("a", "20240305", 2)])
    assert as_set(req.lookup(keys, daily)) == [
        (1, 0, "a", "20240304", 1), (1, 0, "a", "20240305", 2), (1, 1, "q", None, None)
    ]


# Delivered count files and the batch view -----------------------------------------

def test_count_lines_are_parsed_or_quarantined_with_a_reason(spark):
    lines = [
        "hour\t2024032012\t3\tbig",
        "hour\t2024032013\t\\N\tbig\r",
        "hour\t2024032013\t4\t\\N",
        "hour\t2024032013\t4\t",
        "hour\t2024032013\t4",
        "hour\t20240320\t4\tbig",
        "hour\t2024032013\t-4\tbig",
        "hour\t2024032013\t99999999999\tbig",
        "",
        None,
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], schemas.COUNT_LINES)
    good, bad = count_files.hourly_counts_load(df)
    assert as_set(good.select("line_no", "date", "count", "hashtag")) == [
        (1, "2024032012", 3, "big"), (2, "2024032013", None, "big"),
        (3, "2024032013", 4, None), (4, "2024032013", 4, ""),
    ]
    reasons = dict((r.line_no, r.reason) for r in bad.collect())
    assert reasons == {5: "not 4 fields", 6: "bad date", 7: "bad count", 8: "bad count",
                       9: "empty line", 10: "empty line"}


def test_publish_switches_readers_and_earlier_readers_keep_their_build(spark, scratch):
    root = f"{scratch}/rules-batch-view"
    name = "rules_view"
    first = batch_view.build_batch_view(hourly_df(spark, [("2024030401", 1, "a")]), root, name, buckets=2)
    batch_view.publish_batch_view(spark, name, first)
    before = batch_view.open_batch_view(spark, name, fail_fast=True)
    second = batch_view.build_batch_view(hourly_df(spark, [("2024030401", 2, "a")]), root, name, buckets=2)
    batch_view.publish_batch_view(spark, name, second)
    after = batch_view.open_batch_view(spark, name, fail_fast=True)
    assert [r["count"] for r in before.collect()] == [1]
    assert [r["count"] for r in after.collect()] == [2]
    assert batch_view.published_version(spark, name) == second


def test_every_reader_finds_one_whole_build_while_builds_are_published(spark, scratch):
    name = f"busy_view_{uuid.uuid4().hex[:6]}"
    versions = [
        batch_view.build_batch_view(hourly_df(spark, [("2024030401", n, "a"), ("2024030402", n, "b")]), scratch, name, buckets=2)
        for n in (1, 2)
    ]
    batch_view.publish_batch_view(spark, name, versions[0])

    def read(_):
        seen = set()
        for _ in range(15):
            seen.add(tuple(sorted(r["count"] for r in batch_view.open_batch_view(spark, name, fail_fast=True).collect())))
        return seen

    with ThreadPoolExecutor(4) as readers:
        found = readers.map(read, range(4))
        for n in range(60):
            batch_view.publish_batch_view(spark, name, versions[n % 2])
        assert set().union(*found) <= {(1, 1), (2, 2)}


@pytest.mark.parametrize(
    "count, value",
    [("00000000012", 12), ("2147483647", 2147483647), ("0002147483647", 2147483647), ("0", 0),
     ("2147483648", None), ("12\r", None), ("12\n", None), ("", None), ("-1", None), ("99999999999", None)],
)
def test_counts_are_plain_digits_of_any_length_up_to_the_largest_integer(spark, count, value):
    """Count fields made up for the test, some with line ends inside the line."""
    line = f"hour\t2024032013\t{count}\ta"
    lines = spark.createDataFrame([("f", 1, line)], "file string, line_no long, line string")
    row = count_files.classify_count_lines(lines).first()
    assert (row.reason, row["count"]) == ((None, value) if value is not None else ("bad count", None))


def test_missing_batch_view_is_soft_unless_fail_fast(spark):
    soft = batch_view.open_batch_view(spark, "never_published_view")
    assert soft.count() == 0 and soft.schema == schemas.BATCH_VIEW
    with pytest.raises(Exception):
        batch_view.open_batch_view(spark, "never_published_view", fail_fast=True)


def test_one_call_pre_filter_keeps_every_mention(spark):
    p = posts_df(spark, [
        (1, ts(4), "#ab #a"), (2, ts(4), "x#a"), (3, ts(4), "#b"), (4, ts(4), "# lone"), (5, ts(4), None),
    ])
    tags = req.tags_of_args(" a  a ")
    assert tags == ["a"]
    narrowed = views.speed_daily(extract.posts_mentioning(p, tags))
    full = views.speed_daily(p)
    assert as_set(narrowed.where(F.col("hashtag") == "a")) == as_set(full.where(F.col("hashtag") == "a"))
    assert as_set(views.speed_daily(extract.posts_mentioning(p, [""]))) == as_set(full)
    assert extract.posts_mentioning(p, []).count() == 0


def test_merge_with_one_empty_side_returns_the_other(spark):
    side = daily_df(spark, [("a", "20240304", 3), ("b", "20240305", 0)])
    empty = daily_df(spark, [])
    assert as_set(merge.lambda_merge(side, empty)) == as_set(side)
    assert as_set(merge.lambda_merge(empty, side)) == as_set(side)


def test_hour_merge_equals_daily_counts_when_batch_covers_every_hour(spark):
    rows = [(i, ts(4 + i % 2, hour=i % 24, minute=i % 60), "#a #b" if i % 3 else "#a") for i in range(30)]
    p = posts_df(spark, rows)
    live_hours = views.speed_hourly(p)
    batch_hours = counts.batch_hours(
        counts.hourly_mention_counts(extract.unique_mentions(p)).select(
            F.lit("hour").alias("label"), "date", F.col("count").cast("int").alias("count"), "hashtag"
        )
    )
    assert as_set(merge.lambda_merge_hourly(batch_hours, live_hours)) == as_set(views.speed_daily(p))


def test_count_files_are_numbered_exactly_across_many_splits(spark, scratch):
    folder = os.path.join(scratch, f"delivery-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    # Made-up delivery files: many lines, an empty line, a carriage return, a last line without \n.
    texts = {
        "a.tsv": "".join(f"hour\t20240320{h % 24:02d}\t{h}\ttag{h}\n" for h in range(300)) + "\nhour\t2024032012\t1\tx\r\n",
        "b.tsv": "hour\t2024032101\t5\tb\nlast line without newline",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = sorted(
            (os.path.basename(r.file), r.line_no, r.line)
            for r in count_files.load_count_files(spark, folder).collect()
        )
        splits = spark.read.text(folder).select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = []
    for name, text in texts.items():
        body = text[:-1] if text.endswith("\n") else text
        want += [(name, i + 1, line) for i, line in enumerate(body.split("\n"))]
    assert splits > 5
    assert got == sorted(want)


def test_a_delivery_loads_in_one_write_even_when_empty_or_all_good(spark, scratch):
    lines = spark.createDataFrame([("f", 1, "hour\t2024032012\t3\tbig")], schemas.COUNT_LINES)
    good, bad = jobs.load_delivery(spark, lines, os.path.join(scratch, f"load-{uuid.uuid4().hex[:8]}"))
    assert [tuple(r) for r in good.collect()] == [("f", 1, "hour", "2024032012", 3, "big")]
    assert bad.count() == 0
    empty = spark.createDataFrame([], schemas.COUNT_LINES)
    good, bad = jobs.load_delivery(spark, empty, os.path.join(scratch, f"load-{uuid.uuid4().hex[:8]}"))
    assert good.count() == 0 and bad.count() == 0
    assert good.columns == ["file", "line_no", "label", "date", "count", "hashtag"]


# A hot hashtag --------------------------------------------------------------------

def _skew_split_settings(spark):
    """Session settings under which every sizeable join partition counts as skewed."""
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    return before


def _restore(spark, before):
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_answers_stay_exact_when_one_hashtag_holds_a_third_of_all_rows(spark):
    # One tag is in a third of the posts and a third of the requests ask for it.
    texts = ["#hot", "#a #b", "x #c #hot", "#b", "#d #a", "#e"]
    posts = [(i, ts(4 + i % 7, hour=i % 24), texts[i % 6]) for i in range(3000)]
    posts += posts[:50]  # redelivered copies
    args = ["hot", "a hot", "b", "zz c", "hot hot", "d e a"]
    reqs = [(i, args[i % 6]) for i in range(1500)]
    batch_rows = [("hot", "20240305", 7), ("a", "20240306", 0), ("c", "20240304", 3)]

    live = collections.Counter()
    for _, t, text in {p[0]: p for p in posts}.values():
        for w in text.split(" "):
            if w.startswith("#"):
                live[(w[1:], t.strftime("%Y%m%d"))] += 1
    merged = collections.defaultdict(dict)
    for (tag, day), c in live.items():
        merged[tag][day] = c
    for tag, day, c in batch_rows:
        merged[tag][day] = c

    def timeline(tag):
        return json.dumps(dict(sorted(merged.get(tag, {}).items())), separators=(",", ":"))

    want = sorted(
        (rid, pos, w, timeline(w))
        for rid, a in reqs
        for pos, w in enumerate(a.split(" "))
        if w
    )

    before = _skew_split_settings(spark)
    try:
        keys = req.request_keys(requests_df(spark, reqs))
        spread = dict(req.hot_tags(keys, rows_per_task=100).collect())
        answers = req.answer_requests(
            keys, daily_df(spark, batch_rows), views.speed_daily(posts_df(spark, posts)), rows_per_task=100
        )
        got = as_set(answers)
        unspread = as_set(req.answer_requests(
            keys, daily_df(spark, batch_rows), views.speed_daily(posts_df(spark, posts))
        ))
        looked_up = as_set(req.lookup(keys, daily_df(spark, batch_rows), rows_per_task=100))
    finally:
        _restore(spark, before)
    named = collections.Counter(w for _, _, w, _ in want)
    assert spread == {w: -(-n // 100) for w, n in named.items() if n > 100}
    assert spread["hot"] == 10
    assert got == want
    assert unspread == want
    assert looked_up == sorted(
        (rid, pos, w, day, c)
        for rid, pos, w, _ in want
        for day, c in ([(d, c) for t, d, c in batch_rows if t == w] or [(None, None)])
    )
