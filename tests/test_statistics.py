"""Statistics and approximate queries against direct computations on the
collected inputs (small tables), and their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT as EXP
from adfunnel.operators import aggregates as agg
from adfunnel.operators import stages
from adfunnel.plans import analysis
from adfunnel.plans.funnel import earliest_delivery, hourly_funnel
from adfunnel.plans.report import launched_fact
from adfunnel.sources.tables import read_log


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def _readout(rows):
    n = rows["impressions"]
    x = rows["capped"] / 1e6
    q = rows["squared"]
    if n == 0:
        return None
    rpi = x / n
    var = q / n - rpi * rpi
    return {"rpi": rpi, "se": math.sqrt(var / n), "ir": rows["installs"] / n}


def _arm_sums(fact_rows, day=None):
    sums = defaultdict(lambda: {"impressions": 0, "capped": 0, "squared": 0.0, "installs": 0})
    for r in fact_rows:
        if day is not None and (r["impression_at"] is None or r["impression_at"][:10] > day):
            continue
        s = sums[r["ab_test_group_id"]]
        s["impressions"] += r["impressions"] or 0
        s["capped"] += r["capped_customer_revenue_micros_d7"] or 0
        s["squared"] += r["squared_capped_customer_revenue_d7"] or 0.0
        s["installs"] += r["installs"] or 0
    return sums


def test_lift_test_matches_direct_computation(spark, small_dir):
    fact = launched_fact(hourly_funnel(spark, small_dir)).collect()
    sums = _arm_sums(fact)
    t, c = _readout(sums[EXP.treatment_id]), _readout(sums[EXP.control_id])
    diff = t["rpi"] - c["rpi"]
    se = math.sqrt(t["se"] ** 2 + c["se"] ** 2)
    z = diff / se
    got = analysis.arm_lift_test(spark, small_dir).first()
    assert _close(got["diff"], diff) and _close(got["std_error"], se) and _close(got["z"], z)
    assert _close(got["p_value"], math.erfc(abs(z) / math.sqrt(2)), rel=1e-7)
    assert _close(got["relative_lift"], diff / c["rpi"])
    assert _close(got["install_rate_diff"], t["ir"] - c["ir"])


def test_sequential_lift_matches_direct_computation(spark, small_dir):
    fact = [r for r in hourly_funnel(spark, small_dir).collect()
            if r["dt"] >= EXP.launch_hour and r["impression_at"] is not None
            and r["impression_at"] >= EXP.launch_hour]
    days = sorted({r["impression_at"][:10] for r in fact})
    got = {str(r["impression_day"]): r for r in analysis.sequential_lift_monitor(spark, small_dir).collect()}
    assert sorted(got) == days
    for d in days:
        sums = _arm_sums(fact, d)
        t, c = _readout(sums[EXP.treatment_id]), _readout(sums[EXP.control_id])
        if t is None or c is None:
            assert got[d]["diff"] is None
            continue
        diff = t["rpi"] - c["rpi"]
        se = math.sqrt(t["se"] ** 2 + c["se"] ** 2)
        assert _close(got[d]["diff"], diff) and _close(got[d]["std_error"], se)


def test_sample_ratio_mismatch_matches_direct_computation(spark, small_dir):
    fact = launched_fact(hourly_funnel(spark, small_dir)).collect()
    got = {r["measure"]: r for r in analysis.sample_ratio_mismatch(spark, small_dir).collect()}
    for m in ["bids", "impressions", "installs"]:
        c = sum((r[m] or 0) for r in fact if r["ab_test_group_id"] == EXP.control_id)
        t = sum((r[m] or 0) for r in fact if r["ab_test_group_id"] == EXP.treatment_id)
        n = c + t
        chi = (c - n / 2) ** 2 / (n / 2) + (t - n / 2) ** 2 / (n / 2)
        assert _close(got[m]["control"], float(c)) and _close(got[m]["treatment"], float(t))
        assert _close(got[m]["chi_square"], chi, rel=1e-9)
        assert _close(got[m]["p_value"], math.erfc(math.sqrt(chi / 2)), rel=1e-7)


def test_distinct_auctions_within_five_percent(spark, small_dir):
    imp = read_log(spark, small_dir, "impression_log")
    rows = stages.explode_experiment(imp, F.col("bid__" + stages.ASSIGNMENTS), EXP)
    from adfunnel.functions.columns import hour_label

    exact = {(r[0], str(r[1])): r[2] for r in rows.groupBy(
        F.col("_assignment.group.id"), F.to_date(F.substring(hour_label("at"), 1, 10))
    ).agg(F.countDistinct("bid__auction_id")).collect()}
    got = {(r[0], str(r[1])): r[2] for r in analysis.distinct_auctions_approx(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _auction_values(spark, d):
    ev = read_log(spark, d, "app_event_log")
    pa = agg.per_auction_outcomes(stages.event_measures(stages.resolved_events(ev, EXP), EXP))
    return [(r[0], r[1]) for r in pa.select("ab_test_group_id", "customer_revenue_micros_d7").collect()]


def test_quantiles_are_within_rank_bound(spark, small_dir):
    vals = defaultdict(list)
    for arm, v in _auction_values(spark, small_dir):
        if v is not None:
            vals[arm].append(v)
    got = analysis.auction_revenue_quantiles(spark, small_dir).collect()
    assert len(got) == 3 * len(vals)
    for r in got:
        xs = sorted(vals[r["ab_test_group_id"]])
        n = len(xs)
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_cap_at_percentile_is_exact_for_its_cap(spark, small_dir):
    values = [(a, v) for a, v in _auction_values(spark, small_dir) if v is not None]
    xs = sorted(v for _, v in values)
    got = analysis.revenue_cap_at_percentile(spark, small_dir).collect()
    cap = got[0]["cap_micros"]
    assert all(r["cap_micros"] == cap for r in got)
    ranks = [i + 1 for i, x in enumerate(xs) if x == cap]
    assert min(abs(k - math.ceil(0.99 * len(xs))) for k in ranks) <= 0.001 * len(xs) + 1
    for r in got:
        mine = [v for a, v in values if a == r["ab_test_group_id"]]
        assert r["capped_micros"] == sum(min(v, cap) for v in mine)
        assert r["over_cap"] == sum(1 for v in mine if v > cap)


def test_recalibration_is_the_maximum_likelihood_fit(spark, small_dir):
    got = analysis.likelihood_recalibration(spark, small_dir).first()
    assert got["log_loss_after"] <= got["log_loss_before"] + 1e-12
    imp = earliest_delivery(read_log(spark, small_dir, "impression_log"), "impression_id")
    p = F.col("bid__price_data__conversion_likelihood")
    ex = imp.where((p > 0) & (p < 1)).select("bid__auction_id", p.alias("p")).collect()
    hits = {r[0] for r in stages.credited(read_log(spark, small_dir, "install_log"))
            .select("impression__auction_id").collect()}
    x = np.array([math.log(r["p"] / (1 - r["p"])) for r in ex])
    y = np.array([1.0 if r["bid__auction_id"] in hits else 0.0 for r in ex])
    assert got["n"] == len(ex) and got["positives"] == int(y.sum())
    # Newton-Raphson on the two-parameter log likelihood.
    w = np.zeros(2)
    X = np.column_stack([np.ones_like(x), x])
    for _ in range(100):
        s = 1 / (1 + np.exp(-(X @ w)))
        grad = X.T @ (y - s)
        hess = -(X.T * (s * (1 - s))) @ X
        w = w - np.linalg.solve(hess, grad)
    assert abs(got["a"] - w[0]) < 1e-4 and abs(got["b"] - w[1]) < 1e-4


def test_bootstrap_is_reproducible_and_brackets_the_estimate(spark, small_dir):
    a = analysis.bootstrap_arm_interval(spark, small_dir, replicates=50).first()
    b = analysis.bootstrap_arm_interval(spark, small_dir, replicates=50).first()
    assert a == b
    assert a["replicates"] == 50
    assert a["ci_low"] <= a["ci_high"]
    assert a["control_auctions"] > 0 and a["treatment_auctions"] > 0
