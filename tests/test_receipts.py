"""Answers as of the moment of receipt, and folded answers, on made-up posts and requests."""

import datetime as dt
import os
import random
import uuid

import pytest

from hashline import schemas
from hashline.functions.timefmt import hour_index_of_datetime
from hashline.operators import receipt
from hashline.sources import storage
from hashline.streaming import answers, in_order, sources

START = dt.datetime(2024, 3, 4, 23, 30, tzinfo=dt.timezone.utc)


def feed(seed=2):
    """Posts of an hour, a third of all requests for one hashtag, copies, and equal moments."""
    draw = random.Random(seed)
    moment = lambda: START + dt.timedelta(minutes=draw.randint(0, 60))
    posts = []
    for i in range(80):
        arrived = moment()
        text = draw.choice(["#hot", "#hot #hot", "#a #hot", "#b", "none", None])
        posts.append((i, arrived - dt.timedelta(hours=draw.choice([0, 0, 30])), arrived, None, 1, text))
    requests = [(i, moment(), draw.choice(["hot", "hot a", "b  c", None, ""])) for i in range(60)]
    posts, requests = posts + posts[:9], requests + requests[:7]
    return sorted(posts, key=lambda r: r[2]), sorted(requests, key=lambda r: r[1])


@pytest.fixture(scope="module")
def tables(spark):
    posts, requests = feed()
    batch = spark.createDataFrame([("hot", "20240303", 7), ("a", "20240304", 100), ("c", "20240301", 1)], schemas.DAILY_COUNTS)
    return spark.createDataFrame(posts, schemas.POSTS), spark.createDataFrame(requests, schemas.REQUESTS), batch


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.fixture(scope="module")
def expected(tables):
    posts, requests, batch = tables
    return rows(receipt.answers_at_receipt(requests, posts, batch))


def test_spread_hashtags_have_the_same_answers(tables, expected):
    posts, requests, batch = tables
    assert expected and rows(receipt.answers_at_receipt(requests, posts, batch, rows_per_task=3)) == expected


def test_what_is_known_of_an_hour_is_put_together_once(spark):
    hour = hour_index_of_datetime(START)
    steps = [("a", "20240302", hour - 30, 2), ("a", "20240303", hour - 1, 4), ("a", "20240304", hour - 1, 1), ("a", "20240304", hour, 3), ("b", "20240304", hour, 1)]
    steps = spark.createDataFrame(steps, "hashtag string, day string, hour long, n long")
    batch = spark.createDataFrame([("a", "20240301", 5), ("a", "20240303", 0), ("a", "20240304", 9)], schemas.DAILY_COUNTS)
    hours = spark.createDataFrame([("a", hour), ("a", hour - 1), ("c", hour)], "hashtag string, hour long")
    known = {(r.hashtag, r.hour): sorted(map(tuple, r.days)) for r in receipt.days_by_hour(hours, steps, batch).collect()}
    days = [("20240301", 5, True), ("20240302", 2, True), ("20240303", 0, True)]
    assert known == {("a", hour): [*days, ("20240304", 1, False)], ("a", hour - 1): [*days, ("20240304", 0, False)]}


def test_an_hour_without_mentions_has_the_count_that_came_before_it(spark):
    hour = hour_index_of_datetime(START)
    steps = [("a", "20240304", hour - 3, 2), ("a", "20240304", hour - 2, 1), ("a", "20240304", hour + 1, 5), ("a", "20240305", hour + 1, 1)]
    steps = spark.createDataFrame(steps, "hashtag string, day string, hour long, n long")
    hours = spark.createDataFrame([("a", h) for h in (hour - 4, hour, hour + 1, hour + 2)], "hashtag string, hour long")
    found = receipt.days_by_hour(hours, steps, spark.createDataFrame([], schemas.DAILY_COUNTS)).collect()
    known = {r.hour - hour: sorted(map(tuple, r.days)) for r in found if r.days}
    assert known == {
        0: [("20240304", 3, True)],
        1: [("20240304", 3, False), ("20240305", 0, False)],
        2: [("20240304", 8, True), ("20240305", 1, True)],
    }


def test_posts_without_a_hashtag_are_not_kept_in_the_state(spark, scratch):
    root = os.path.join(scratch, f"state-{uuid.uuid4().hex[:8]}")
    posts, requests = feed()
    spark.createDataFrame(posts, schemas.POSTS).write.parquet(os.path.join(root, "posts"))
    spark.createDataFrame(requests, schemas.REQUESTS).write.parquet(os.path.join(root, "requests"))
    both = in_order.one_feed(sources.post_stream(spark, os.path.join(root, "posts")), sources.request_stream(spark, os.path.join(root, "requests")))
    query = both.writeStream.format("noop").option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    kept = max(sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in query.recentProgress)
    assert kept == len({p[0] for p in posts if "#" in (p[5] or "")}) + len({r[0] for r in requests})


def pieces(data, n):
    """``data`` in ``n`` runs that keep its order."""
    size = -(-len(data) // n)
    return [data[i : i + size] for i in range(0, len(data), size)]


def test_runs_hold_every_micro_batch_once():
    written = {}
    for last in range(600):
        start = in_order.run_start(last)
        written[last] = [*(n for run in in_order.runs(start, last - 1) for n in written[run]), last]
        held = [n for run in in_order.runs(0, last) for n in written[run]]
        assert sorted(held) == list(range(last + 1)) and len(in_order.runs(0, last)) <= 7 * 4
    assert sum(map(len, written.values())) < 4 * 600  # each is written a few times at most


@pytest.mark.parametrize("post_files, request_files, fan", [(6, 2, 8), (2, 6, 2), (7, 7, 2)])
def test_answers_do_not_depend_on_how_the_feed_is_cut(
    spark, scratch, tables, expected, monkeypatch, post_files, request_files, fan
):
    monkeypatch.setattr(in_order, "FAN", fan)
    root = os.path.join(scratch, f"in-order-{uuid.uuid4().hex[:8]}")
    posts, requests = feed()
    land = lambda name, schema, part: spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(os.path.join(root, name))
    cut = [pieces(posts, post_files), pieces(requests, request_files)]
    open_batch = lambda session: tables[2]
    before = []
    for half in (0, 1):
        for name, schema, parts in zip(("posts", "requests"), (schemas.POSTS, schemas.REQUESTS), cut):
            middle = len(parts) // 2
            for part in parts[middle:] if half else parts[:middle]:
                land(name, schema, part)
        both = in_order.one_feed(
            sources.post_stream(spark, os.path.join(root, "posts"), 1), sources.request_stream(spark, os.path.join(root, "requests"), 1)
        )
        query = in_order.start_in_order(both, os.path.join(root, "out"), os.path.join(root, "checkpoint"), open_batch)
        query.awaitTermination()
        assert query.exception() is None
        written = rows(in_order.read_in_order(spark, os.path.join(root, "out")))
        assert set(before) <= set(written)  # an answer never changes
        before = written
    out = os.path.join(root, "out")
    assert answers.fold_answers(spark, os.path.join(out, "answers"), os.path.join(root, "folded")) > 0
    assert rows(in_order.read_in_order(spark, out, os.path.join(root, "folded"))) == written
    held = rows(in_order.answers_held(spark, out, tables[2]))
    assert held and sorted(written + held) == expected


def test_folded_answers_are_read_without_their_micro_batches(spark, scratch, monkeypatch):
    root = os.path.join(scratch, f"answers-{uuid.uuid4().hex[:8]}")
    out, folded = os.path.join(root, "answers"), os.path.join(root, "folded")
    write = lambda n, attempt=1: spark.createDataFrame([(n, 0, "a", "{}")], schemas.ANSWERS).write.parquet(f"{out}/batch_id={n}/attempt={attempt}")
    ids = lambda: sorted(r.request_id for r in answers.read_answers(spark, out, folded).collect())
    assert ids() == [] and answers.fold_answers(spark, out, folded) == -1
    for n in range(3):
        write(n)
    write(1, attempt=2)
    assert ids() == [0, 1, 2] and answers.fold_answers(spark, out, folded) == 2
    write(3)
    assert answers.fold_answers(spark, out, folded) == 3 == answers.fold_answers(spark, out, folded)
    write(4)
    looked_into = []
    newest = storage.newest_attempt
    monkeypatch.setattr(storage, "newest_attempt", lambda s, folder, *a: looked_into.append(folder) or newest(s, folder, *a))
    assert ids() == [0, 1, 2, 3, 4]
    assert [os.path.basename(f) for f in looked_into] == ["batch_id=4"]
