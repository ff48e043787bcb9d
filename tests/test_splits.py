"""Seeded splits: exact sizes, stratification, and no dependence on partitioning."""

from __future__ import annotations

import math


def _cohort(spark, n=503):
    return spark.createDataFrame([(i, int(i % 7 < 3)) for i in range(n)], "patient_id BIGINT, outcome INT")


def _brute_force_sample(folder: str, n: int, seed: int) -> list[tuple]:
    """The n distinct intake rows with the smallest seeded hash, by hand."""
    import hashlib
    import os

    import pandas as pd

    pdf = pd.read_parquet(os.path.join(folder, "intake_submissions.parquet")).drop_duplicates()
    h = pdf["submission_id"].map(
        lambda k: int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16))
    picked = pdf.assign(_h=h).sort_values(["_h", "submission_id"]).head(n).drop(columns="_h")
    return sorted(tuple(None if pd.isna(v) else v for v in r) for r in picked.itertuples(index=False))


def test_sample_job_matches_brute_force_on_odd_rows(spark, odd_dir):
    from glyco.plans import intake_jobs

    for n in (1, 37, 10**7):
        got = intake_jobs.sample_rows(spark, odd_dir, n=n, seed=7)
        rows = sorted(tuple(v for v in r) for r in got.collect())
        want = _brute_force_sample(odd_dir, n, 7)
        assert len(rows) == len(want) == min(n, len(want))
        assert [r[0] for r in rows] == [r[0] for r in want]
        assert len({r[0] for r in rows}) == len(rows)
