"""Streaming jobs on a small feed of posts built here.

The posts are made up for the test. They land as separate files, one per
micro-batch, with redelivered copies in later files, a late post and a post
without text; the query is stopped and restarted from its checkpoint half
way. Results are compared with a brute-force count of the same rows. Each
job runs with exact deduplication state and with a one-day redelivery
horizon; files arrive an hour apart, so both must give the same rows.
"""

import collections
import datetime as dt
import os
import uuid

import pytest

from hashline import schemas
from hashline.operators import requests as req
from hashline.plans import jobs
from hashline.sources import batch_view
from hashline.streaming import answers, archive, ingest, sources, speed_view

UTC = dt.timezone.utc


def t(day, hour=12):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


FILES = [
    [(1, t(4), "#a #b"), (2, t(4, 23), "#a")],
    [(1, t(4), "#a #b"), (3, t(5, 0), "#a #a"), (4, t(5), None)],
    [(5, t(2), "late #b"), (2, t(4, 23), "#a"), (6, t(6), "# ##c")],
]


def brute_force_daily():
    seen = {}
    for rows in FILES:
        for pid, ts, text in rows:
            seen[pid] = (ts, text)
    want = collections.Counter()
    for ts, text in seen.values():
        for w in (text or "").split(" "):
            if w.startswith("#"):
                want[(w[1:], ts.strftime("%Y%m%d"))] += 1
    return dict(want)


@pytest.fixture
def folder(scratch):
    path = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def land(spark, feed, rows, file_no=0):
    """Append one file; its rows arrive ``file_no`` hours after the feed opens."""
    arrived = dt.datetime(2024, 3, 10, tzinfo=UTC) + dt.timedelta(hours=file_no)
    full = [(pid, ts, arrived, None, 1, text) for pid, ts, text in rows]
    spark.createDataFrame(full, schemas.POSTS).coalesce(1).write.mode("append").parquet(feed)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_running_counts_survive_a_restart_and_ignore_copies(spark, folder, horizon):
    feed, view, ckpt, snaps = (os.path.join(folder, n) for n in ("feed", "view", "ckpt", "snaps"))

    def start():
        stream = sources.post_stream(spark, feed, max_files_per_trigger=1)
        return speed_view.start_speed_view(speed_view.running_counts(stream, redelivery_horizon=horizon), view, ckpt)

    land(spark, feed, FILES[0], 0)
    land(spark, feed, FILES[1], 1)
    run(start())
    first_part = speed_view.compact_speed_view(spark, view, snaps)
    assert first_part is not None and first_part >= 1
    land(spark, feed, FILES[2], 2)
    run(start())

    want = brute_force_daily()
    from_log = {(h, d): c for h, d, c in speed_view.read_speed_view(spark, view).collect()}
    with_snapshot = {(h, d): c for h, d, c in speed_view.read_speed_view(spark, view, snapshots_path=snaps).collect()}
    assert from_log == want
    assert with_snapshot == want

    second_part = speed_view.compact_speed_view(spark, view, snaps)
    assert second_part > first_part
    assert speed_view.latest_snapshot(spark, snaps)[0] == second_part
    compacted = {(h, d): c for h, d, c in speed_view.read_speed_view(spark, view, snapshots_path=snaps).collect()}
    assert compacted == want


def test_a_file_that_arrives_days_behind_is_counted_archived_and_answered(spark, folder):
    feed, view, out = (os.path.join(folder, n) for n in ("feed", "view", "archive"))
    for file_no, rows in ((200, [(1, t(4), "#a")]), (0, [(2, t(4), "#a #late")])):
        land(spark, feed, rows, file_no)
        stream = sources.post_stream(spark, feed, max_files_per_trigger=1)
        run(speed_view.start_speed_view(speed_view.running_counts(stream), view, os.path.join(folder, "c1")))
        run(archive.start_archive(sources.post_stream(spark, feed, 1), out, os.path.join(folder, "c2")))
    live = speed_view.read_speed_view(spark, view)
    assert {(r.hashtag, r.cnt) for r in live.collect()} == {("a", 2), ("late", 1)}
    assert archive.read_archive(spark, out).count() == 2
    answers_ = req.answer_requests(req.keys_of_args(spark, "late"), batch_view.empty_batch_view(spark).selectExpr(
        "hashtag", "date AS day", "CAST(count AS long) AS cnt"), live)
    assert [r.result for r in answers_.collect()] == ['{"20240304":1}']


def test_unfinished_log_batches_are_not_compacted(spark, folder):
    view, snaps = os.path.join(folder, "view"), os.path.join(folder, "snaps")
    rows = spark.createDataFrame([("a", "20240304", 1)], "hashtag STRING, day STRING, cnt BIGINT")
    rows.write.parquet(os.path.join(view, "batch_id=0"))
    os.makedirs(os.path.join(view, "batch_id=1"))  # a batch whose write has not finished
    assert speed_view.finished_batches(spark, view) == 0
    assert speed_view.compact_speed_view(spark, view, snaps) == 0


def test_files_of_batches_that_a_snapshot_covers_are_not_listed(spark, folder):
    view, snaps = os.path.join(folder, "view"), os.path.join(folder, "snaps")
    schema = "hashtag STRING, day STRING, cnt BIGINT"
    old, new = [("a", "20240304", 1), ("old", "20240201", 3)], [("a", "20240304", 2)]
    spark.createDataFrame(old, schema).write.parquet(os.path.join(view, "batch_id=0"))
    assert speed_view.compact_speed_view(spark, view, snaps, first_day="20240301") == 0
    spark.createDataFrame(new, schema).write.parquet(os.path.join(view, "batch_id=1"))
    found = speed_view.read_speed_view(spark, view, snapshots_path=snaps)
    assert [tuple(r) for r in found.collect()] == [("a", "20240304", 2)]
    assert not [f for f in found.inputFiles() if "batch_id=0" in f]


def test_answers_rise_while_the_live_stream_runs(spark, folder):
    feed, view, ckpt = (os.path.join(folder, n) for n in ("feed", "view", "ckpt"))
    name = f"unpublished_{uuid.uuid4().hex[:8]}"
    land(spark, feed, FILES[0], 0)
    query = speed_view.start_speed_view(
        speed_view.running_counts(sources.post_stream(spark, feed)), view, ckpt, available_now=False
    )
    try:
        seen = []
        for rows in ([(7, t(4), "#a")], [(8, t(4), "#a #a")]):
            query.processAllAvailable()
            seen += jobs.answer_from_saved_views(spark, req.keys_of_args(spark, "a"), name, view).collect()
            land(spark, feed, rows, 1)
        query.processAllAvailable()
        assert query.isActive
        seen += jobs.answer_from_saved_views(spark, req.keys_of_args(spark, "a"), name, view).collect()
    finally:
        query.stop()
    assert [r.result for r in seen] == ['{"20240304":2}', '{"20240304":3}', '{"20240304":5}']


def test_empty_view_reads_as_empty(spark, folder):
    df = speed_view.read_speed_view(spark, os.path.join(folder, "nothing"))
    assert df.count() == 0 and df.columns == ["hashtag", "day", "cnt"]


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_archive_keeps_each_post_once_on_its_utc_day(spark, folder, horizon):
    feed, out, ckpt = (os.path.join(folder, n) for n in ("feed", "archive", "ckpt"))

    def start():
        return archive.start_archive(sources.post_stream(spark, feed, 1), out, ckpt, redelivery_horizon=horizon)

    land(spark, feed, FILES[0], 0)
    run(start())
    land(spark, feed, FILES[1], 1)
    land(spark, feed, FILES[2], 2)
    run(start())
    got = sorted((r.post_id, r.day) for r in archive.read_archive(spark, out).collect())
    assert got == [(1, "20240304"), (2, "20240304"), (3, "20240305"), (4, "20240305"), (5, "20240302"), (6, "20240306")]


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_requests_are_answered_once_from_the_views(spark, folder, horizon):
    feed, out, ckpt = (os.path.join(folder, n) for n in ("requests", "answers", "ckpt"))
    daily = "hashtag STRING, day STRING, cnt BIGINT"

    def open_views(session):
        assert session.conf.get("spark.sql.adaptive.enabled") == "true"
        batch = session.createDataFrame([("a", "20240304", 1)], daily)
        live = session.createDataFrame([("a", "20240304", 5), ("a", "20240305", 2)], daily)
        return batch, live

    def land_requests(rows):
        spark.createDataFrame([(i, t(4), a) for i, a in rows], schemas.REQUESTS).coalesce(1).write.mode(
            "append"
        ).parquet(feed)

    def start():
        stream = sources.request_stream(spark, feed, 1)
        return answers.start_answering(stream, open_views, out, ckpt, redelivery_horizon=horizon)

    land_requests([(1, "a b")])
    run(start())
    land_requests([(1, "a b"), (2, "a")])
    run(start())
    got = sorted(tuple(r) for r in answers.read_answers(spark, out).collect())
    a = '{"20240304":1,"20240305":2}'
    assert got == [(1, 0, "a", a), (1, 1, "b", "{}"), (2, 0, "a", a)]


@pytest.mark.parametrize("cut", [1, 2, 7])
def test_running_counts_do_not_depend_on_how_the_feed_is_cut(spark, folder, cut):
    feed, view, ckpt = (os.path.join(folder, n) for n in ("feed", "view", "ckpt"))
    rows = [r for f in FILES for r in f]
    for i in range(0, len(rows), cut):
        land(spark, feed, rows[i:i + cut], i)
    stream = sources.post_stream(spark, feed, max_files_per_trigger=2)
    run(speed_view.start_speed_view(speed_view.running_counts(stream), view, ckpt))
    got = {(h, d): c for h, d, c in speed_view.read_speed_view(spark, view).collect()}
    assert got == brute_force_daily()


def test_expiring_view_drops_posts_older_than_its_retention(spark, folder):
    feed, view, ckpt = (os.path.join(folder, n) for n in ("feed", "view", "ckpt"))

    def start():
        stream = sources.post_stream(spark, feed, max_files_per_trigger=1)
        return speed_view.start_speed_view(speed_view.expiring_counts(stream, "7 days"), view, ckpt)

    land(spark, feed, [(1, t(1), "#a"), (2, t(20), "#a #b")], 0)
    run(start())
    # The watermark is now 7 days before March 20: a post of March 2 is too
    # late and is dropped, one of March 19 still counts.
    land(spark, feed, [(3, t(2), "#a"), (4, t(19), "#a"), (2, t(20), "#a #b")], 1)
    run(start())
    got = {(h, d): c for h, d, c in speed_view.read_speed_view(spark, view).collect()}
    assert got == {("a", "20240301"): 1, ("a", "20240320"): 1, ("b", "20240320"): 1, ("a", "20240319"): 1}
    window = speed_view.read_speed_view_window(spark, view, "20240314", "20240320")
    assert sorted(tuple(r) for r in window.collect()) == [
        ("a", "20240319", 1), ("a", "20240320", 1), ("b", "20240320", 1)
    ]


def test_requests_answered_from_the_deployed_views(spark, folder):
    feed, view, ckpt, snaps = (os.path.join(folder, n) for n in ("feed", "view", "ckpt", "snaps"))

    def start():
        stream = sources.post_stream(spark, feed, max_files_per_trigger=1)
        return speed_view.start_speed_view(speed_view.running_counts(stream), view, ckpt)

    land(spark, feed, FILES[0], 0)
    run(start())
    speed_view.compact_speed_view(spark, view, snaps)
    land(spark, feed, FILES[1], 1)
    land(spark, feed, FILES[2], 2)
    run(start())

    name = f"deployed_{uuid.uuid4().hex[:8]}"
    hourly = spark.createDataFrame([("hour", "2024030401", 7, "a")], schemas.BATCH_VIEW)
    batch_view.publish_batch_view(
        spark, name, batch_view.build_batch_view(hourly, os.path.join(folder, "batch"), name, buckets=2)
    )
    keys = req.keys_of_args(spark, "a zz")
    got = sorted(tuple(r) for r in jobs.answer_from_saved_views(spark, keys, name, view, snaps).collect())
    assert got == [(0, 0, "a", '{"20240304":7,"20240305":2}'), (0, 1, "zz", "{}")]
    recent = jobs.answer_from_saved_views(
        spark, keys, name, view, snaps, first=dt.date(2024, 3, 5), last=dt.date(2024, 3, 5)
    )
    assert sorted(tuple(r) for r in recent.collect())[0] == (0, 0, "a", '{"20240305":2}')

    requests_feed, out, answer_ckpt = (os.path.join(folder, n) for n in ("requests", "answers", "answer-ckpt"))
    spark.createDataFrame([(9, t(6), "zz a")], schemas.REQUESTS).coalesce(1).write.parquet(requests_feed)
    opener = answers.deployed_views(name, view, snaps)
    run(answers.start_answering(sources.request_stream(spark, requests_feed, 1), opener, out, answer_ckpt))
    streamed = sorted(tuple(r) for r in answers.read_answers(spark, out).collect())
    assert streamed == [(9, 0, "zz", "{}"), (9, 1, "a", '{"20240304":7,"20240305":2}')]


def test_only_the_newest_finished_attempt_of_a_batch_is_read(spark, folder):
    out = os.path.join(folder, "answers")
    rows = [(1, 0, "a", "{}")]
    spark.createDataFrame(rows, schemas.ANSWERS).write.parquet(os.path.join(out, "batch_id=0", "attempt=1"))
    newer = [(1, 0, "a", '{"20240304":1}')]
    spark.createDataFrame(newer, schemas.ANSWERS).write.parquet(os.path.join(out, "batch_id=0", "attempt=2"))
    os.makedirs(os.path.join(out, "batch_id=0", "attempt=3"))  # a write that has not finished
    spark.createDataFrame([(2, 0, "b", "{}")], schemas.ANSWERS).write.parquet(os.path.join(out, "batch_id=1", "attempt=1"))
    got = sorted(tuple(r) for r in answers.read_answers(spark, out).collect())
    assert got == [(1, 0, "a", '{"20240304":1}'), (2, 0, "b", "{}")]
    assert answers.read_answers(spark, os.path.join(folder, "none")).count() == 0


def test_ingest_stores_every_delivered_row_once_across_a_restart(spark, folder):
    feed, out, ckpt = (os.path.join(folder, n) for n in ("feed", "out", "ckpt"))

    def start():
        return ingest.start_ingest(sources.post_stream(spark, feed, max_files_per_trigger=1), out, ckpt)

    land(spark, feed, FILES[0], 0)
    land(spark, feed, FILES[1], 1)
    run(start())
    run(start())
    land(spark, feed, FILES[2], 2)
    run(start())
    got = collections.Counter(
        (r.post_id, r.tweet, r.day) for r in ingest.read_ingested(spark, out).collect()
    )
    want = collections.Counter(
        (pid, text, ts.strftime("%Y%m%d")) for rows in FILES for pid, ts, text in rows
    )
    assert got == want
