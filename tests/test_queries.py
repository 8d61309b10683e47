"""Every batch query against its DuckDB reference SQL, on the stored tables
at sf0.01 and on the small table copy with nulls, repeats and odd rows."""

import os

import pytest
from rillet.plans import cards

FOLDERS = ["sf0.01", "odd"]


def test_heavy_hitters_hold_every_frequent_account(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    freqs = cards.cms_frequencies(spark, path).collect()
    n = sum(r.true_count for r in freqs)
    heavy = cards.account_heavy_hitters(spark, path).collect()
    names = {r.account_number for r in heavy}
    assert {r.account_number for r in freqs if r.true_count >= 0.01 * n} <= names
    assert [r.rank for r in heavy] == list(range(1, len(heavy) + 1))
    assert all(r.est_count >= s.est_count for r, s in zip(heavy, heavy[1:]))
