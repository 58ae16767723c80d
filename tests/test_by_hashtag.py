"""Tables bucketed by hashtag get as many buckets as their own size asks for."""

import os
import uuid

import pytest

from hashline.plans.workspace import passing_dir, shared_dir
from hashline.sources import by_hashtag


def buckets_of(spark, table):
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0].data_type)


def passing_tables(spark):
    folder = os.path.join(shared_dir(spark), "hashline")
    return [f for f in os.listdir(folder) if f.startswith("unsorted-")] if os.path.isdir(folder) else []


def test_buckets_follow_the_rows_and_not_the_shuffles(spark, scratch):
    rows = spark.range(20_000).selectExpr("concat('tag', id % 500) as hashtag", "uuid() as value")
    small, large = (f"by_hashtag_{uuid.uuid4().hex[:8]}" for _ in range(2))
    by_hashtag.write(rows, os.path.join(scratch, small), small, "value")
    by_hashtag.write(rows, os.path.join(scratch, large), large, "value", bucket_bytes=100_000)
    assert buckets_of(spark, small) == 1
    assert 5 <= buckets_of(spark, large) <= 20
    for table in (small, large):
        counted = spark.table(table).groupBy("hashtag").count()
        assert {r["count"] for r in counted.collect()} == {40} and counted.count() == 500
    assert passing_tables(spark) == []


def test_no_rows_and_very_many(spark, scratch):
    name = f"by_hashtag_{uuid.uuid4().hex[:8]}"
    by_hashtag.write(spark.createDataFrame([], "hashtag string"), os.path.join(scratch, name), name)
    assert spark.table(name).count() == 0
    assert by_hashtag.bucket_count(spark, 10**15) == 100_000


def test_a_passing_folder_goes_even_if_its_work_fails(spark):
    with pytest.raises(ZeroDivisionError):
        with passing_dir(spark, "passing") as folder:
            spark.range(3).write.parquet(folder)
            assert os.path.isdir(folder)
            1 / 0
    assert not os.path.exists(folder)


def test_rows_that_take_little_room_get_buckets_by_their_number(spark, scratch, monkeypatch):
    monkeypatch.setattr(by_hashtag, "BUCKET_ROWS", 5_000)
    name = f"by_hashtag_{uuid.uuid4().hex[:8]}"
    rows = spark.range(20_000).selectExpr("concat('tag', id % 500) as hashtag", "1 as value")
    by_hashtag.write(rows, os.path.join(scratch, name), name, "value")
    assert buckets_of(spark, name) == 4 and spark.table(name).count() == 20_000
