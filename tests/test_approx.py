"""Approximate jobs return values whose rank lies within their stated tolerance."""

import bisect

from pyspark.sql import functions as F

from riskframe.plans import jobs


def rank_ok(sorted_values, v, target, tol):
    lo, hi = bisect.bisect_left(sorted_values, v), bisect.bisect_right(sorted_values, v) - 1
    if lo > hi:
        return False
    return lo - tol <= target <= hi + tol


def test_approx_amount_quartiles(spark, data_root):
    raw = f"{data_root}/sf0.01"
    got = {r["statistic"]: r["value"] for r in jobs.approx_amount_summary(spark, raw).collect()}
    exact = {r["statistic"]: r["value"] for r in jobs.amount_summary(spark, raw).collect()}
    values = sorted(r[0] for r in jobs.read_events(spark, raw, "train_events").where("operaton_amt is not null").select("operaton_amt").collect())
    n = len(values)
    for s in ("count", "null_count", "mean", "min", "max"):
        assert got[s] == exact[s]
    for label, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert rank_ok(values, got[label], (n - 1) * q, 0.001 * n)


def test_approx_gap_median(spark, data_root):
    raw = f"{data_root}/sf0.01"
    got = jobs.approx_global_gap_statistics(spark, raw).first()
    exact = jobs.global_gap_statistics(spark, raw).first()
    assert (got["n_gaps"], got["mean_time_diff"], got["max_time_diff"]) == (exact["n_gaps"], exact["mean_time_diff"], exact["max_time_diff"])
    gaps = sorted(r[0] for r in jobs._timeline(spark, raw).where("time_diff is not null").select("time_diff").collect())
    assert rank_ok(gaps, got["median_time_diff"], (len(gaps) - 1) / 2, 0.001 * len(gaps))


def test_approx_session_medians(spark, data_root):
    raw = f"{data_root}/sf0.01"
    got = jobs.approx_session_median_amount(spark, raw).collect()
    amounts = {}
    for r in jobs.read_events(spark, raw, "train_events").select("session_id", F.coalesce("operaton_amt", F.lit(0.0))).collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in got:
        vals = sorted(amounts[r["session_id"]])
        assert r["session_num_events"] == len(vals)
        assert rank_ok(vals, r["session_median_amt"], (len(vals) - 1) / 2, max(1, 0.01 * len(vals)))


def test_approx_rarity_matches_exact_here(spark, data_root):
    raw = f"{data_root}/sf0.01"
    got = {r["table_name"]: r for r in jobs.approx_rarity_thresholds(spark, raw).collect()}
    exact = {r["table_name"]: r for r in jobs.rarity_thresholds(spark, raw).collect()}
    assert set(got) == set(exact)
    for t, r in exact.items():
        assert got[t]["n_keys"] == r["n_keys"]
        assert got[t]["threshold"] == r["threshold"] and got[t]["n_rare"] == r["n_rare"]
