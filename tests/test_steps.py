"""Tests for setting Spark job descriptions on steps and running steps concurrently."""

from functools import partial
from threading import Barrier

import pytest

from querywake.concurrency import run_concurrently
from querywake.session import named_step


def label(spark):
    return spark.sparkContext.getLocalProperty("spark.job.description")


def test_named_step_sets_and_restores_job_description(spark):
    with named_step(spark, "outer"):
        with pytest.raises(OSError, match="inner"), named_step(spark, "inner"):
            raise OSError(label(spark))
        assert label(spark) == "outer"
    assert label(spark) is None


def test_concurrent_steps_inherit_caller_job_description_and_stay_isolated(spark):
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        inherited_description = label(spark)
        with named_step(spark, name):
            barrier.wait()
            return inherited_description, label(spark)

    with named_step(spark, "job"):
        assert run_concurrently(partial(run_step, name) for name in "ab") == [
            ("job", "a"),
            ("job", "b"),
        ]


def test_failed_step_does_not_cancel_other_steps(spark):
    results = []

    def fail():
        raise OSError("made to fail")

    with pytest.raises(OSError, match="made to fail"):
        run_concurrently([fail, lambda: results.append(spark.range(3).count())])
    assert results == [3]
