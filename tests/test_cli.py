import os

from digestline.__main__ import main


def test_cli_runs_a_job_and_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    main(["plans.feedback_jobs.top_requested_ids", sf0001, "--out", out, "--param", "k=5"])
    rows = spark.read.parquet(out).collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
    assert 0 < len(rows) <= 5
