"""Session helpers: concurrent jobs and the work folder."""

import pytest

from kestrel.session import checkpoint_root, new_work_dir, run_concurrently


def test_run_concurrently_keeps_order_and_raises(spark):
    got = run_concurrently(lambda: spark.range(5).count(), lambda: spark.range(7).count(), lambda: 3)
    assert got == [5, 7, 3]

    def boom():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        run_concurrently(lambda: spark.range(2).count(), boom)


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark)) and "/kestrel/job/" in a
