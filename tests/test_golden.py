"""The timeline service's sample run, rebuilt as a job over hand-made tables.

The sample feeds two posts again and again, all on 2013-01-23, and asks for
the timeline of ``california`` while batch counts cover four days of 2009.
The hourly batch rows below are made up for the test so that their daily
sums equal the published sample days; the answers must match the published
timelines character for character.
"""

import datetime as dt

import pytest

from hashline import schemas
from hashline.operators import requests as req
from hashline.plans import views

UTC = dt.timezone.utc

BATCH_HOURS = [
    ("2009102209", 100),
    ("2009102221", 15),
    ("2009102312", 115),
    ("2009102400", 58),
    ("2009102423", 100),
    ("2009102501", 19),
]
PAIR = ("#california is cool", "I like #california")
BATCH_DAYS = '"20091022":115,"20091023":115,"20091024":158,"20091025":19'


def answer(spark, repeats: int) -> str:
    hourly = spark.createDataFrame(
        [("hour", d, c, "california") for d, c in BATCH_HOURS], schemas.BATCH_VIEW
    )
    start = dt.datetime(2013, 1, 23, 9, tzinfo=UTC)
    rows = [
        (i, start + dt.timedelta(seconds=i), start + dt.timedelta(seconds=i), "20130123", 1, PAIR[i % 2])
        for i in range(2 * repeats)
    ]
    posts = spark.createDataFrame(rows, schemas.POSTS)
    keys = req.keys_of_args(spark, "california")
    answers = req.answer_requests(keys, views.batch_daily(hourly), views.speed_daily(posts))
    return answers.first()["result"]


def test_no_posts_yet_gives_the_batch_days(spark):
    assert answer(spark, 0) == "{" + BATCH_DAYS + "}"


@pytest.mark.parametrize("repeats, live", [(38, 76), (68, 136), (96, 192), (116, 232), (143, 286)])
def test_live_day_grows_after_the_batch_days(spark, repeats, live):
    assert answer(spark, repeats) == "{" + BATCH_DAYS + f',"20130123":{live}' + "}"
