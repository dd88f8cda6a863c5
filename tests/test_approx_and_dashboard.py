"""Approximate quantiles stay within their rank bounds; dashboard rows agree with their parts."""

import bisect

from pyspark.sql import functions as F

from tripspark.plans import features, insights, recommendations
from tripspark.sources.tables import read_table


def _rank_ok(sorted_values, value, p, bound):
    lo, hi = bisect.bisect_left(sorted_values, value), bisect.bisect_right(sorted_values, value) - 1
    target = p * (len(sorted_values) - 1)
    return hi >= lo and (lo - bound <= target <= hi + bound)


def test_approx_box_stats_within_rank_bound(spark, small_dir):
    flights = read_table(spark, small_dir, "flights").where(F.col("flightType").isNotNull() & F.col("price").isNotNull())
    prices = {}
    for r in flights.select("flightType", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    exact = {r["flightType"]: r for r in insights.price_box_stats(spark, small_dir).collect()}
    for r in insights.approx_price_box_stats(spark, small_dir).collect():
        values = sorted(prices[r["flightType"]])
        assert r["n"] == len(values) == exact[r["flightType"]]["n"]
        for col, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            assert _rank_ok(values, r[col], p, 0.01 * len(values)), (r["flightType"], col)
        assert r["lower"] in values and r["upper"] in values


def test_approx_median_speed_within_rank_bound(spark, small_dir):
    speeds = sorted(r["distance_per_hour"] for r in features.distance_per_hour(spark, small_dir).collect() if r["distance_per_hour"] is not None)
    got = features.approx_distance_per_hour_median(spark, small_dir).first()
    assert got["n"] == len(speeds)
    assert _rank_ok(speeds, got["median_estimate"], 0.5, 0.001 * len(speeds))


def test_dashboard_agrees_with_history_and_recommendations(spark, small_dir):
    dash = {r["userCode"]: r for r in recommendations.user_dashboard(spark, small_dir).collect()}
    history = {r["userCode"]: r for r in recommendations.visit_history(spark, small_dir).collect()}
    recs = {}
    for r in recommendations.recommend_places(spark, small_dir).orderBy("userCode", "rank").collect():
        recs.setdefault(r["userCode"], []).append((r["place"], r["avg_price"]))
    assert set(dash) == set(history)
    for code, row in dash.items():
        assert row["visited_text"] == history[code]["visited_text"]
        want = recs.get(code, [])
        assert row["recommended"] == [p for p, _ in want]
        assert row["recommended_prices"] == [a for _, a in want]
        assert (row["message"] is None) == bool(want)
        assert not set(row["recommended"]) & set(history[code]["visited"])
