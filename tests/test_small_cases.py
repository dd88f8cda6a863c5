"""Hand-built rows with known answers, including odd values (nulls, bad dates, ties)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripspark.functions import calendar_columns, parse_travel_date, round_half_up
from tripspark.operators import evaluation as E
from tripspark.operators import features as FE
from tripspark.operators import preprocessing as PP
from tripspark.operators import recommender as R
from tripspark.operators.links import broken_links
from tripspark.operators.quantiles import exact_quantiles
from tripspark.operators.validation import validate_table

HOTELS = "travelCode long, userCode long, name string, place string, days int, price double, total double, date string"


def test_dates_and_calendar(spark):
    rows = [("09/26/2019",), ("09-28-2019",), ("12/29/2019",), ("1-6-2020",), ("2020-02-29",), (" 9/26/2019 ",),
            ("13/01/2019",), ("02/30/2019",), ("9/26/19",), ("x",), ("",), (None,), ("09/26-2019",)]
    df = spark.createDataFrame(rows, "date string").withColumn("d", parse_travel_date("date"))
    df = df.withColumns(calendar_columns("d"))
    got = {r["date"]: (r["d"], r["month"], r["day_of_week"], r["is_weekend"], r["quarter"]) for r in df.collect()}
    assert got["09/26/2019"] == (dt.date(2019, 9, 26), 9, 3, 0, 3)
    assert got["09-28-2019"] == (dt.date(2019, 9, 28), 9, 5, 1, 3)
    assert got["12/29/2019"] == (dt.date(2019, 12, 29), 12, 6, 1, 4)
    assert got["1-6-2020"] == (dt.date(2020, 1, 6), 1, 0, 0, 1)
    assert got["2020-02-29"] == (dt.date(2020, 2, 29), 2, 5, 1, 1)
    assert got[" 9/26/2019 "][0] == dt.date(2019, 9, 26)
    for bad in ["13/01/2019", "02/30/2019", "9/26/19", "x", "", None, "09/26-2019"]:
        assert got[bad] == (None, None, None, None, None)


def test_speed_imputation_uses_exact_median(spark):
    rows = [(1, 400.0, 1.0), (2, 900.0, 2.0), (3, 300.0, 1.0), (4, 500.0, 0.0), (5, 600.0, None)]
    df = spark.createDataFrame(rows, "travelCode long, distance double, time double")
    out = {r["travelCode"]: (r["distance_per_hour"], r["imputed"]) for r in FE.impute_speed(df).collect()}
    assert out[4] == (400.0, True) and out[5] == (400.0, True)  # median of 400, 450, 300
    assert out[2] == (450.0, False)


def test_round_half_up_is_engine_neutral(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (0.5,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got[0] == 2.68 and got[2] == 0.5 and math.isnan(got[3]) and got[4] is None


def _fixture_hotels(spark):
    price = {"A": 100.0, "B": 200.0, "C": 300.0, "D": 500.0}
    stays = {1: "AAB", 2: "AC", 3: "BCCD", 4: "ABCD", 5: "A"}
    rows, code = [], 0
    for user, places in stays.items():
        for p in places:
            code += 1
            rows.append((code, user, f"H{p}", p, 1, price[p], price[p], "01/01/2020"))
    rows.append((999, 6, "HZ", None, 1, 50.0, 50.0, None))  # a stay without place
    return spark.createDataFrame(rows, HOTELS)


def test_similarity_matches_worked_example(spark):
    sim = R.place_similarity(R.interactions(_fixture_hotels(spark)))
    got = {(r["place"], r["other"]): r["similarity"] for r in sim.collect()}
    want = {"AB": 0.654654, "AC": 0.308607, "AD": 0.267261, "BC": 0.707107, "BD": 0.816497, "CD": 0.866025}
    for pair, v in want.items():
        assert got[(pair[0], pair[1])] == pytest.approx(v, abs=1e-6)
        assert got[(pair[1], pair[0])] == pytest.approx(v, abs=1e-6)
    assert len(got) == 12


def test_recommendations_match_worked_example(spark):
    hotels = _fixture_hotels(spark).where(F.col("userCode") != 6)
    users = spark.createDataFrame([(u, "c", f"n{u}", "none", 30) for u in [1, 2, 3, 4, 5, 9]],
                                  "code long, company string, name string, gender string, age int")
    recs = {(r["userCode"], r["rank"]): r for r in R.recommend(users, hotels).collect()}
    expect = {(1, 1): ("C", 0.861167), (1, 2): ("D", 0.725000), (2, 1): ("B", 1.0), (2, 2): ("D", 0.657555),
              (3, 1): ("A", 0.831250), (5, 1): ("B", 0.925), (5, 2): ("C", 0.479983), (5, 3): ("D", 0.285774)}
    for key, (place, score) in expect.items():
        assert recs[key]["place"] == place
        assert recs[key]["score"] == pytest.approx(score, abs=1e-6)
        assert recs[key]["source"] == "collaborative"
    assert not [k for k in recs if k[0] == 4]  # visited everything
    cold = [recs[(9, k)]["place"] for k in (1, 2, 3)]
    assert cold == ["A", "C", "B"] and recs[(9, 1)]["score"] is None and recs[(9, 1)]["source"] == "popular"


def test_no_covisits_rank_by_price_then_name(spark):
    rows = [(1, 1, "HA", "A", 1, 100.0, 100.0, "d"), (2, 2, "HB", "B", 1, 200.0, 200.0, "d"),
            (3, 3, "HC", "C", 1, 300.0, 300.0, "d")]
    hotels = spark.createDataFrame(rows, HOTELS)
    users = spark.createDataFrame([(u, None, None, None, None) for u in (1, 2, 3)],
                                  "code long, company string, name string, gender string, age int")
    recs = {(r["userCode"], r["rank"]): (r["place"], round(r["score"], 6)) for r in R.recommend(users, hotels).collect()}
    assert recs[(1, 1)] == ("B", 0.15) and recs[(1, 2)] == ("C", 0.0)
    assert recs[(2, 1)] == ("A", 0.15) and recs[(2, 2)] == ("C", 0.15)
    assert recs[(3, 1)] == ("B", 0.15) and recs[(3, 2)] == ("A", 0.0)


def test_one_hot_and_standardize(spark):
    train = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("b", 3.0), (None, 4.0)], "c string, x double")
    spec = PP.fit_spec(train, ["c"], ["x"])
    assert spec.slots == {"c": ["a", "b"]}
    assert spec.means == [2.5] and spec.stds[0] == pytest.approx(1.118034, abs=1e-6)
    score = spark.createDataFrame([("a", 2.5), ("b", 2.5), ("z", 2.5), (None, 2.5)], "c string, x double")
    vecs = [list(r["features"]) for r in PP.encoder(spec).transform(score).collect()]
    assert vecs == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]
    const = PP.fit_spec(spark.createDataFrame([(5.0,), (5.0,)], "x double"), [], ["x"])
    assert const.scales == [1.0]


def test_metrics_examples(spark):
    reg = spark.createDataFrame([(1, "m", a, p) for a, p in [(100.0, 110.0), (200.0, 190.0), (300.0, 330.0), (400.0, 400.0)]],
                                "e long, model_name string, actual double, predicted double")
    m = E.regression_metrics(reg, ["e"]).first()
    assert (m["MAE"], m["RMSE"], m["R2"]) == (12.5, 16.583, 0.978)
    const = spark.createDataFrame([(1, 5.0, 5.0), (1, 5.0, 5.0), (2, 5.0, 5.0), (2, 5.0, 6.0)], "e long, actual double, predicted double")
    r2 = {r["e"]: r["R2"] for r in E.regression_metrics(const, ["e"]).collect()}
    assert r2 == {1: 1.0, 2: 0.0}
    cls = spark.createDataFrame([(1, a, p) for a, p in zip("fffmmn", "ffmmff")], "e long, actual string, predicted string")
    c = E.classification_metrics(cls, ["e"]).first()
    assert (c["accuracy"], c["macro_precision"], c["macro_recall"], c["macro_f1"]) == (0.5, 0.3333, 0.3889, 0.3571)
    report = {r["row"]: r for r in E.classification_report(cls, ["e"]).collect()}
    assert report["weighted avg"]["f1"] == pytest.approx(0.4524, abs=1e-4)
    assert report["accuracy"]["precision"] is None and report["accuracy"]["support"] == 6
    assert report["n"]["support"] == 1 and report["n"]["precision"] == 0.0


def test_gate_boundary(spark):
    df = spark.createDataFrame([(0.9,), (0.8999,), (0.89995,), (float("nan"),), (None,)], "r double")
    assert [r[0] for r in df.select(E.passes_gate(F.col("r"), 0.90)).collect()] == [True, False, True, False, False]


def test_validation_checks(spark):
    cols = ["travelCode", "userCode", "from", "to", "flightType", "price", "time", "distance", "agency", "date"]
    full = spark.range(1000).select(*[F.lit("v").alias(c) for c in cols], F.lit("").alias("extra"))
    assert [r["passed"] for r in validate_table(full).collect()] == [True, True, True]
    short = full.limit(999)
    assert [r["passed"] for r in validate_table(short).collect()] == [True, True, False]
    missing = validate_table(full.drop("agency")).collect()
    assert missing[0]["passed"] is False and missing[0]["observed"] == "agency"
    nulled = full.withColumn("extra", F.when(F.col("travelCode") == "v", None).otherwise(F.col("extra")))
    checks = validate_table(nulled).collect()
    assert checks[1]["passed"] is False and checks[1]["observed"] == "1000"


def test_chosen_users_get_what_everyone_gets(spark):
    hotels = _fixture_hotels(spark)
    users = spark.createDataFrame([(u, "Acme", f"U{u}", "none", 30) for u in range(1, 8)], "code long, company string, name string, gender string, age int")
    full = {}
    for r in sorted(R.recommend(users, hotels).collect(), key=lambda r: r["rank"]):
        full.setdefault(r["userCode"], []).append(r["place"])
    codes = spark.createDataFrame([(1,), (4,), (4,), (99,)], "userCode long")
    got = {r["userCode"]: r["places"] for r in R.recommend_for(codes, hotels).collect()}
    assert got == {1: full[1], 4: [], 99: full[7]}  # 4 stayed everywhere, 99 nowhere


def test_rankings_are_judged_on_the_next_new_place(spark):
    stays = [(1, "A", "01/01/2019"), (1, "B", "02/01/2020"), (1, "C", "03/01/2020"), (2, "A", "01/01/2019"),
             (2, "B", "01/02/2019"), (2, "A", "05/01/2020"), (3, "C", "01/01/2019"), (3, "D", "05/01/2020"), (4, "A", "05/01/2020")]
    rows = [(i, u, f"H{p}", p, 1, 100.0, 100.0, d) for i, (u, p, d) in enumerate(stays)]
    out = {r["method"]: r for r in R.evaluate_rankings(spark.createDataFrame(rows, HOTELS), "2020-01-01").collect()}
    # Only user 1 moves on to a place of the old catalogue that is new to them: B, which user 2 links to A.
    assert (out["hybrid"]["users"], out["hybrid"]["hits"], out["hybrid"]["mrr"]) == (1, 1, 1.0)
    none = {r["method"]: r for r in R.evaluate_rankings(spark.createDataFrame(rows[:1], HOTELS), "2020-01-01").collect()}
    assert (none["popular"]["users"], none["popular"]["hits"], none["popular"]["hit_rate"], none["popular"]["mrr"]) == (0, 0, None, None)


def test_broken_links_ignore_exact_copies(spark):
    user = "code long, company string, name string, gender string, age int"
    users = spark.createDataFrame([(1, "Acme", "Ana", None, 30)] * 2 + [(2, "Acme", "Bia", None, 30), (2, "Acme", "Bia", "none", 30)], user)
    flights = spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 3)], "travelCode long, userCode long")
    hotels = spark.createDataFrame([(10, 1, "H", "P"), (11, 1, "H", "P"), (13, 2, "h", "P"), (13, 2, "X", None)],
                                   "travelCode long, userCode long, name string, place string")
    got = sorted(tuple(r) for r in broken_links(users, flights, hotels).collect())
    assert got == [("place_hotels_differ", "P", 3), ("stay_without_flight", "13", 2), ("trip_users_differ", "11", 2),
                   ("unknown_user", "3", 1), ("user_records_differ", "2", 2)]


def test_exact_quantiles_equal_the_built_in_ones(spark):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 'a', 'b') as k", "if(id % 11 = 0, null, cast((id * 7919) % 613 as double)) as v")
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["k"]: (r["n"], r["q"]) for r in exact_quantiles(df, "v", probabilities, "k").collect()}
    want = {r["k"]: (r["n"], r["q"]) for r in df.groupBy("k").agg(F.count("v").alias("n"), F.percentile("v", probabilities).alias("q")).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: n for k, (n, _) in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1]) for k in want)
    assert tuple(exact_quantiles(df.limit(0), "v", [0.5]).first()) == (0, [None])
