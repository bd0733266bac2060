"""Approximate reports stay within their stated error against exact values."""

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import items


def test_distinct_ids_within_five_percent(spark, sf001):
    ev = items.valid_day_items(spark, sf001).where(F.col("id").isNotNull())
    exact = {r.ds: r.n for r in ev.groupBy(F.col("day").alias("ds")).agg(F.count_distinct("id").alias("n")).collect()}
    est = {r.ds: r.approx_ids for r in items.approx_distinct_questions_per_day(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    total = ev.select("id").distinct().count()
    merged = items.approx_distinct_over_range(items.daily_id_sketches(spark, sf001), "2024-01-01", "2024-03-31").first()[0]
    assert abs(merged - total) <= 0.05 * total


def test_lag_percentiles_within_rank_bounds(spark, sf001):
    ev = items.valid_day_items(spark, sf001).dropDuplicates(["event_id"])
    lag = (F.unix_micros("emitted_at") - F.unix_date("day").cast("bigint") * 86_400_000_000) / 1e6
    lags = ev.select("day", lag.alias("lag")).toPandas()
    got = {r.ds: r for r in items.ingest_lag_percentiles(spark, sf001).collect()}
    assert set(got) == set(lags.day)
    for day, g in lags.groupby("day"):
        v = np.sort(g.lag.values)
        n = len(v)
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            lo = v[max(0, int(np.floor((q - 0.01) * n)) - 1)]
            hi = v[min(n - 1, int(np.ceil((q + 0.01) * n)))]
            assert lo <= getattr(got[day], col) <= hi


def test_all_days_estimate_merges_daily_sketches(spark, sf001):
    ev = items.valid_day_items(spark, sf001).where(F.col("id").isNotNull())
    exact = ev.select("id").distinct().count()
    days = ev.select("day").distinct().count()
    r = items.approx_distinct_questions_all_days(spark, sf001).first()
    assert r.num_days == days
    assert abs(r.approx_ids - exact) <= 0.05 * exact
