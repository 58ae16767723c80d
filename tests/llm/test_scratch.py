"""Intermediate tables are deleted with the step that they served."""

import os

import pytest

from hashline.llm.scratch import stored, stored_alone


def folder_of(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_the_result_stays(spark):
    folders = []

    def inner():
        first = stored(spark.range(10), "first")
        folders.append(folder_of(first))
        return first.where("id > 3")

    def outer():
        second = stored_alone(spark, inner, "second")
        folders.append(folder_of(second))
        assert [os.path.exists(f) for f in folders] == [False, True]
        return second.where("id > 5")

    result = stored_alone(spark, outer, "third")
    assert sorted(r.id for r in result.collect()) == [6, 7, 8, 9]
    assert not any(map(os.path.exists, folders))


def test_a_failed_step_leaves_nothing(spark):
    folders = []

    def fail():
        folders.append(folder_of(stored(spark.range(3), "first")))
        raise ValueError("made to fail")

    with pytest.raises(ValueError):
        stored_alone(spark, fail, "never")
    assert not os.path.exists(folders[0])
    assert os.path.exists(folder_of(stored(spark.range(3), "later")))
