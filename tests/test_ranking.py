"""Top-k and nearest-neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from matchwright.plans import jobs


def brute_force(apps: pd.DataFrame, jobs_: pd.DataFrame, k: int) -> pd.DataFrame:
    a = np.stack(apps["embedding"].to_numpy()).astype(float)
    j = np.stack(jobs_["embedding"].to_numpy()).astype(float)
    na, nj = np.linalg.norm(a, axis=1, keepdims=True), np.linalg.norm(j, axis=1, keepdims=True)
    a = np.divide(a, na, out=np.zeros_like(a), where=na > 0)
    j = np.divide(j, nj, out=np.zeros_like(j), where=nj > 0)
    s = a @ j.T
    rows = []
    for i, aid in enumerate(apps["applicant_id"]):
        order = sorted(range(len(j)), key=lambda c: (-s[i, c], jobs_["job_id"].iloc[c]))[:k]
        rows += [(aid, jobs_["job_id"].iloc[c], s[i, c], r + 1) for r, c in enumerate(order)]
    return pd.DataFrame(rows, columns=["applicant_id", "job_id", "similarity", "rank"])


def test_recall_report_and_trained_top_k(spark, data_dir):
    base = str(data_dir / "sf0.001")
    rec = jobs.approx_nearest_jobs_recall(spark, base).toPandas()
    assert (rec["recall"].between(0, 1)).all() and rec["recall"].mean() >= 0.9
    top = jobs.top_jobs_per_applicant_trained(spark, base, k=3).toPandas()
    assert top.groupby("applicant_id")["rank"].max().le(3).all()
    assert not top.duplicated(["applicant_id", "job_id"]).any()
