"""Views that change in part, pairs of views, author sketches and frequent hashtags, on made-up rows."""

import collections
import datetime as dt
import glob
import os
import random
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from hashline import schemas
from hashline.operators import authors, ranges
from hashline.operators.counts import batch_point_filter
from hashline.plans import cycle, jobs
from hashline.plans import reference_sql as ref
from hashline.sources import batch_view, view_pair, view_parts
from hashline.streaming import archive, frequent, sources
from tests.conftest import duck_over

UTC = dt.timezone.utc


def t(day, hour=12):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


@pytest.fixture
def root(scratch):
    return os.path.join(scratch, f"changes-{uuid.uuid4().hex[:8]}")


@pytest.fixture
def name():
    return f"view_{uuid.uuid4().hex[:8]}"


def hours(spark, rows):
    return spark.createDataFrame([("hour", d, c, h) for d, c, h in rows], schemas.BATCH_VIEW)


def read(spark, name):
    return sorted((r.date, r["count"], r.hashtag) for r in spark.table(name).collect())


def publish(spark, name, root, rows):
    batch_view.publish_batch_view(spark, name, batch_view.build_batch_view(hours(spark, rows), root, name, 2))


def test_replaced_hours_and_days(spark, root, name):
    build = lambda rows: batch_view.build_batch_view(hours(spark, rows), root, name, 2)
    publish(spark, name, root, [("2024030123", 1, "a"), ("2024030400", 2, "a"), ("2024030512", 3, "b")])
    opened = spark.table(name)
    view_parts.replace_hours(spark, name, build([("2024030401", 5, "a"), ("2024030600", 6, "c")]), first_hour="2024030400")
    assert read(spark, name) == [("2024030123", 1, "a"), ("2024030401", 5, "a"), ("2024030600", 6, "c")]
    view_parts.replace_hours(spark, name, build([("2024030402", 7, "a")]), days=["20240304", "20240301"])
    assert read(spark, name) == [("2024030402", 7, "a"), ("2024030600", 6, "c")]
    view_parts.replace_hours(spark, name, build([("2024030400", 8, "z")]), first_hour="2024030400")
    assert read(spark, name) == [("2024030400", 8, "z")]
    parts = view_parts.parts_of(spark, batch_view.published_version(spark, name))
    assert len(parts) == 3  # the part that held only later hours is gone
    assert opened.count() == 3  # a reader keeps what it opened
    with pytest.raises(ValueError):
        view_parts.replace_hours(spark, name, parts[0].table, days=["2024' OR 1"])


def post(i, ts, arrived, text):
    return (i, ts, arrived, None, i, text)


def archived(spark, root):
    rows = [post(1, t(4), t(4), "#a #a"), post(2, t(5), t(5), "#b"), post(3, t(5), t(12), "#b #late"), post(4, t(11), t(11), "#a")]
    path = os.path.join(root, "archive")
    archive.append_posts(spark.createDataFrame(rows, schemas.POSTS), path)
    return path


def test_a_run_counts_what_had_arrived_and_a_failed_one_changes_nothing(spark, root, name, monkeypatch):
    path = archived(spark, root)
    publish(spark, name, root, [("2024030112", 9, "old"), ("2024030412", 50, "a")])
    cycle.batch_run(spark, path, name, root, t(4, 0), t(11, 0), buckets=2)
    want = [("2024030112", 9, "old"), ("2024030412", 2, "a"), ("2024030512", 1, "b")]
    assert read(spark, name) == want

    def fail(*args):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(view_parts, "publish_batch_view", fail)
    with pytest.raises(RuntimeError):
        cycle.batch_run(spark, path, name, root, t(4, 0), t(18, 0), buckets=2)
    assert read(spark, name) == want


def test_late_posts_change_their_own_days_only(spark, root, name):
    path = archived(spark, root)
    cycle.batch_run(spark, path, name, root, t(1, 0), t(11, 0), buckets=2)
    for folder in glob.glob(os.path.join(path, "day=2024031*")) + glob.glob(os.path.join(path, "day=20240304")):
        with open(os.path.join(folder, "part-unreadable.parquet"), "wb") as f:
            f.write(b"not a Parquet file, put here by the test: reading this day fails")
    late = spark.createDataFrame([(t(5),), (t(12),)], "ts timestamp")
    fix = lambda: sorted(tuple(r) for r in cycle.correct_late(spark, path, name, root, late, t(11, 0), buckets=2).collect())
    assert fix() == [("b", "2024030512", 1, 2), ("late", "2024030512", 0, 1)]
    assert read(spark, name) == [("2024030412", 2, "a"), ("2024030512", 1, "late"), ("2024030512", 2, "b")]
    before = batch_view.published_version(spark, name)
    assert fix() == [] and batch_view.published_version(spark, name) == before
    none = cycle.correct_late(spark, path, name, root, late.where("false"), t(11, 0), buckets=2)
    assert none.count() == 0


def test_readers_see_both_halves_of_one_pair(spark, root, name):
    """Pairs are published while others read them; both halves of pair N hold the count N."""
    seen, stop = [], threading.Event()

    def publish_number(n):
        build = batch_view.build_batch_view(hours(spark, [("2024030400", n, "a")]), root, name, 1)
        live = view_pair.write_live_snapshot(spark.createDataFrame([("a", "20240305", n)], schemas.DAILY_COUNTS), root)
        view_pair.publish_pair(spark, name, str(n), build, live)

    def keep_reading():
        while not stop.is_set():
            pair = view_pair.open_pair(spark, name)
            seen.append({pair.label, *(str(r.cnt) for r in pair.days().collect())})

    publish_number(1)
    first = view_pair.open_pair(spark, name)
    reader = threading.Thread(target=keep_reading)
    reader.start()
    try:
        for n in range(2, 7):
            publish_number(n)
        with pytest.raises(Exception):
            view_pair.publish_pair(spark, name, "9", "no_such_build", "/no/such/snapshot")
    finally:
        stop.set()
        reader.join()
    assert view_pair.open_pair(spark, name).label == "6"
    assert {r.cnt for r in first.days().collect()} == {1}
    assert len(seen) > 1 and all(len(s) == 1 for s in seen)


def test_range_totals_of_random_ranges(spark):
    draw = random.Random(5)
    counts = [(f"202403{d:02}{h:02}", draw.randint(0, 9), draw.choice("ab")) for d in range(1, 29) for h in range(24) if draw.random() < 0.2]
    counts += [("2024030100", 4, "a"), ("2024030100", None, "a"), ("bad", 9, "a")]
    hour = lambda d: int((dt.datetime.strptime(d, "%Y%m%d%H") - dt.datetime(1970, 1, 1)).total_seconds()) // 3600
    low = hour("2024022900")
    keys = [(i, 0, draw.choice("abc"), *sorted(low + draw.randint(0, 800) for _ in range(2))) for i in range(300)]
    totals = ranges.running_totals(hours(spark, counts))
    got = ranges.range_totals(spark.createDataFrame(keys + keys[:5], "request_id long, pos int, hashtag string, start long, end long"), totals).collect()
    assert len(got) == 305
    for r in got:
        want = sum(c for d, c, h in counts if h == r.hashtag and c and d != "bad" and r.start <= hour(d) < r.end)
        assert r.cnt == want


def test_authors_lie_within_a_twentieth(spark, sf01, odd):
    for tables in (sf01, odd):
        want = {(h, w): n for h, w, n in duck_over(tables).execute(ref.WEEKLY_AUTHORS).fetchall()}
        got = {(r.hashtag, r.week): r.authors for r in jobs.weekly_authors(spark, tables).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_sketches_of_many_authors_merge(spark):
    rows = spark.range(300_000).selectExpr(
        "id as post_id", "timestamp'2024-03-04 12:00:00' + make_interval(0, 0, 0, 0, int(id % 50)) as ts", "id % 90000 as user_id",
        "if(id % 3 = 0, '#all #third', '#all') as tweet",
    )
    stored = authors.hourly_authors(rows)
    got = {r.hashtag: r.authors for r in authors.weekly_authors(stored).collect()}
    assert got["all"] == pytest.approx(90_000, rel=0.05) and got["third"] == pytest.approx(30_000, rel=0.05)


def mentions_of(draw, n):
    return [f"h{int(draw.paretovariate(0.6))}" for _ in range(n)]


def test_merged_summaries_keep_their_bound(spark):
    draw, size = random.Random(3), 50
    feeds = [mentions_of(draw, n) for n in (4000, 10, 2500, 0)]
    table = lambda rows: spark.createDataFrame([(h,) for h in rows], "hashtag string")
    one = frequent.merged(*(frequent.summary(table(f), size) for f in feeds), size=size)
    want, n = collections.Counter(sum(feeds, [])), sum(map(len, feeds))
    kept = {r.hashtag: r.cnt for r in one.collect()}
    assert kept.pop(None) == n and len(kept) <= size
    assert all(0 <= c - kept.get(h, 0) <= n / (size + 1) for h, c in want.items())
    listed = {r.hashtag for r in frequent.frequent(one, 0.05, size).collect()}
    assert {h for h, c in want.items() if c >= 0.05 * n} <= listed <= {h for h, c in want.items() if c >= 0.03 * n}


def test_frequent_hashtags_across_restarts_and_replays(spark, root):
    draw, feed, kept, ckpt = random.Random(4), *(os.path.join(root, n) for n in ("feed", "kept", "ckpt"))
    want = collections.Counter()

    def land(i):
        said = mentions_of(draw, 300)
        want.update(said)
        rows = [post(1000 * i + k, t(4), t(4 + i), f"#{h}") for k, h in enumerate(said)]
        rows += rows[:40]  # copies have the same arrival
        spark.createDataFrame(rows, schemas.POSTS).coalesce(1).write.mode("append").parquet(feed)

    def run():
        query = frequent.start_frequent(sources.post_stream(spark, feed, 1), kept, ckpt, size=40)
        query.awaitTermination()
        assert query.exception() is None

    for i in range(4):
        land(i)
        if i % 2:
            run()
    # The last micro-batch is written again, as after a restart that finds it unfinished.
    last = max(int(p.rsplit("=", 1)[1]) for p in glob.glob(os.path.join(kept, "batch_id=*")))
    said = [f"h{i % 7}" for i in range(70)]
    want.update(said)
    for _ in range(2):
        frequent.merge_into(kept, 40)(spark.createDataFrame([(h,) for h in said], "hashtag string"), last + 1)
    got = {r.hashtag: r.cnt for r in frequent.read_summary(spark, kept).collect()}
    n = got.pop(None)
    assert n == sum(want.values()) and len(got) <= 40
    assert all(0 <= c - got.get(h, 0) <= n / 41 for h, c in want.items())


def test_unknown_hashtags_read_no_rows(spark, root, name):
    rows = spark.range(200_000).selectExpr("'hour' as label", "'2024030400' as date", "1 as count", "concat('tag', id * 2) as hashtag")
    build = batch_view.build_batch_view(rows, root, name, 1)

    def rows_read(tag):
        found = batch_point_filter(spark.table(build), tag)
        rows = found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(rows), scan.metrics().apply("numOutputRows").value()

    assert rows_read("tag201") == (0, 0)
    found, scanned = rows_read("tag200")
    assert found == 1 and scanned > 0
