"""First-fit-decreasing packing and spec replay against plain-Python versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from tidemark.operators.storage import first_fit_decreasing
from tidemark.plans import storage_reports as S


def _ffd_plain(sizes, cap):
    bins, fill = [], []
    for s in sizes:
        for i, total in enumerate(fill):
            if total + s <= cap:
                fill[i] += s
                bins.append(i)
                break
        else:
            fill.append(s)
            bins.append(len(fill) - 1)
    return [b + 1 for b in bins], [fill[b] for b in bins]


@pytest.mark.parametrize("seed", range(5))
def test_first_fit_decreasing_matches_plain_loop(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.integers(1, 512_000, size=300))[::-1]
    bins, totals = first_fit_decreasing(sizes, 512_000)
    want_bins, want_totals = _ffd_plain([int(s) for s in sizes], 512_000)
    assert list(bins) == want_bins and list(totals) == want_totals


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bin_packing_job(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = pd.read_parquet(os.path.join(folder, "data_files.parquet")).drop_duplicates("file_path")
    small = files[(files.content == "DATA") & (files.record_count > 0)
                  & (files.file_size_bytes < 512_000)]
    want = {}
    for _, g in small.groupby(["table_name", small.partition_value.fillna("<none>")]):
        g = g.sort_values(["file_size_bytes", "file_path"], ascending=[False, True])
        bins, totals = _ffd_plain(list(g.file_size_bytes), 512_000)
        for path, b, t in zip(g.file_path, bins, totals):
            want[path] = (b, t)
    got = {r.file_path: (r.bin_no, r.bin_bytes) for r in S.compaction_bin_packing(spark, folder).collect()}
    assert got == want


def _norm_type(t):
    t = t.lower()
    return "bigint" if t == "long" else t
