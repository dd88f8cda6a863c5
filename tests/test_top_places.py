import random

import pytest

from tripspark.operators import recommender as R


def stays(spark, seed, users=25, places=40):
    """Made-up stays: few per user, equal prices at many places, some rows without a place or price."""
    rng = random.Random(seed)
    level = {p: rng.choice([50.0, 80.0, 80.0001, 120.0, 300.0, None]) for p in range(places)}
    rows = [
        (u, f"p{p:02d}", level[p] if rng.random() < 0.9 else None)
        for u in range(users)
        for p in rng.choices(range(places), k=rng.choice([1, 2, 5]))
    ]
    rows += [(900, f"p{p:02d}", level[p]) for p in range(3)] + [(901, None, 10.0), (None, "p01", 10.0)]
    return spark.createDataFrame(rows, "userCode bigint, place string, price double")


@pytest.mark.parametrize("seed, weights", [(1, (0.7, 0.3)), (2, (0.0, 1.0)), (3, (1.0, 0.0))])
def test_pruned_ranking_equals_the_head_of_the_full_one(spark, seed, weights):
    inputs = R.RecommenderInputs(stays(spark, seed))
    tables = (
        inputs.interactions,
        R.shared_similarity(inputs.interactions),
        inputs.user_prices.where("userCode % 5 != 0"),
        R.place_price_scaled(inputs.place_prices),
    )
    full = R.rank_places(*tables, weights).where("rank <= 4").collect()
    for limit in (1000, 5):
        pruned = R.top_places(*tables, 4, weights, max_places=limit).collect()
        assert {(r.userCode, r.rank, r.place, round(r.score, 9)) for r in pruned} == {
            (r.userCode, r.rank, r.place, round(r.score, 9)) for r in full
        }
        assert len(pruned) == len(full)


def test_blocks_spread_a_user_who_stayed_everywhere(spark):
    rows = [(1, f"p{p}", 1 + p % 3) for p in range(60)] + [(2, "p1", 2), (2, "p2", 1), (3, "p7", 4)]
    inter = spark.createDataFrame(rows, "userCode bigint, place string, stays bigint")
    pairs = R.visit_pairs(inter, block=10)
    assert pairs.count() == 60 * 59 // 2 + 1
    assert pairs.where("place >= other").count() == 0
    whole, cut = (
        {(r.place, r.other): round(r.similarity, 12) for r in R.shared_similarity(inter, block=b).collect()} for b in (1000, 10)
    )
    assert whole == cut and len(cut) == 60 * 59


def test_no_stays_give_no_places(spark):
    inputs = R.RecommenderInputs(stays(spark, 1).limit(0))
    inter = inputs.interactions
    top = R.top_places(inter, R.shared_similarity(inter), inputs.user_prices, R.place_price_scaled(inputs.place_prices))
    assert top.count() == 0
