"""Erasing an author from the archive and both views, on made-up posts and on the sf0.01 and odd tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from hashline import schemas
from hashline.operators import counts, extract
from hashline.plans import cycle, erasure
from hashline.plans import reference_sql as ref
from hashline.sources import batch_view, tables
from hashline.streaming import archive
from tests.conftest import assert_same_rows, duck_over
from tests.test_plans import plan_of

UTC = dt.timezone.utc
END = dt.datetime(2024, 4, 8, tzinfo=UTC)


def t(day, hour=12):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


class System:
    """An archive, a batch view counted from it, and the live totals of the same posts."""

    def __init__(self, spark, scratch, posts):
        self.spark, base = spark, os.path.join(scratch, f"erasure-{uuid.uuid4().hex[:8]}")
        self.archive, self.root, self.views = (os.path.join(base, n) for n in ("archive", "erased", "views"))
        self.name = f"view_{uuid.uuid4().hex[:8]}"
        archive.append_posts(posts, self.archive)
        cycle.batch_run(spark, self.archive, self.name, self.views, dt.datetime(1970, 1, 1), END, buckets=2)
        self.live = counts.count_by_date(extract.unique_mentions(posts))

    def erase(self, user_id):
        return erasure.erase_author(self.spark, user_id, self.archive, self.root, self.name, self.views, END, buckets=2)

    def daily(self):
        """The daily counts as the archive, the batch view and the live view have them."""
        posts = erasure.read_archive(self.spark, self.archive, self.root)
        batch = batch_view.open_batch_view(self.spark, self.name, fail_fast=True)
        live = erasure.without_erased_mentions(self.live, self.root)
        return [counts.count_by_date(extract.mentions(posts)), counts.daily_rollup(batch), live]

    def agreed(self):
        first, *others = [sorted(tuple(r) for r in df.select("hashtag", "day", "cnt").collect()) for df in self.daily()]
        for rows in others:
            assert rows == first
        return first


def post(i, day, user, text):
    return (i, t(day), t(day), None, user, text)


ROWS = [
    post(1, 4, 7, "#a #a #only"), post(2, 4, 8, "#a"), post(3, 5, 8, "#b"), post(4, 6, None, "#a #b"), post(5, 6, 7, "#b"),
    post(6, 7, 7, None), post(7, 8, 9, "#c"),
]


@pytest.fixture
def system(spark, scratch):
    return System(spark, scratch, spark.createDataFrame(ROWS, schemas.POSTS).coalesce(1))


def test_an_author_goes_and_the_rest_stays(spark, system):
    assert system.erase(7)
    want = [("a", "20240304", 1), ("a", "20240306", 1), ("b", "20240305", 1), ("b", "20240306", 1), ("c", "20240308", 1)]
    assert system.agreed() == want
    replaced = erasure.replaced_files(spark, system.root).collect()
    assert sorted(r.day for r in replaced) == ["20240304", "20240306", "20240307"]
    version = batch_view.published_version(spark, system.name)
    assert not system.erase(7) and not system.erase(12345)
    assert batch_view.published_version(spark, system.name) == version

    for row in replaced:
        with open(os.path.join(system.archive, row.file), "wb") as f:
            f.write(b"not a Parquet file, put here by the test: opening it fails")
    assert system.agreed() == want
    assert system.erase(8)  # one of the author's posts lies in a file that the first erasure wrote
    assert system.agreed() == [("a", "20240306", 1), ("b", "20240306", 1), ("c", "20240308", 1)]
    archive.append_posts(spark.createDataFrame([post(8, 4, 9, "#late")], schemas.POSTS), system.archive)
    assert erasure.read_archive(spark, system.archive, system.root, ["20240304"]).count() == 1
    again = spark.createDataFrame(ROWS, schemas.POSTS)
    left = erasure.without_erased_authors(again, system.root)
    assert left.columns == again.columns and sorted(r.post_id for r in left.collect()) == [4, 7]


def test_a_failed_erasure_can_be_repeated(spark, system, monkeypatch):
    before = system.agreed()

    def fail(*args):
        raise RuntimeError("made to fail")

    with monkeypatch.context() as broken:
        broken.setattr(counts, "merge_partial_counts", fail)
        with pytest.raises(RuntimeError):
            system.erase(7)
    assert sorted(tuple(r) for r in erasure.without_erased_mentions(system.live, system.root).collect()) == before
    assert erasure.read_archive(spark, system.archive, system.root).count() == len(ROWS)
    assert system.erase(7)
    assert ("a", "20240304", 1) in system.agreed()


@pytest.mark.parametrize("size", ["sf01", "odd"])
def test_all_views_match_sql(spark, scratch, size, request):
    folder = request.getfixturevalue(size)
    system = System(spark, scratch, tables.posts(spark, folder))
    assert system.erase(902134567788120001)
    for daily in system.daily():
        assert_same_rows(daily.select("hashtag", "day", F.col("cnt").cast("long")), duck_over(folder), ref.DAILY_COUNTS_WITHOUT_AUTHOR)


def test_posts_are_not_shuffled_to_keep_erased_authors_out(spark, scratch):
    posts = spark.createDataFrame(ROWS, schemas.POSTS)
    automatic = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(automatic)
    spark.conf.set(automatic, "-1")
    try:
        plan = plan_of(erasure.without_erased_authors(posts, os.path.join(scratch, "nothing-erased")))
    finally:
        spark.conf.set(automatic, before)
    assert "LeftAnti" in plan and "hashpartitioning" not in plan
