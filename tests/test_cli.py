"""The command-line runner lists every job and runs one."""

from kestrel.__main__ import available_jobs, main
from tests.conftest import scale_dir


def test_every_job_is_listed_with_a_purpose():
    jobs = available_jobs()
    assert "revenue_for_period" in jobs and "clean_listings" in jobs and len(jobs) >= 70
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())


def test_run_writes_result(spark, scratch):
    out = f"{scratch}/result"
    assert main(["region_stats", scale_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
