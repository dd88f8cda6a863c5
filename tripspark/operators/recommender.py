"""Place recommender: stay counts, cosine place similarity, price affinity.

Notation: n(u, p) is user u's number of stays (hotel rows) at place p. The
catalogue is every place with a stay. Each user is scored against the
catalogue places they have never visited:

* raw(u, c)    = sum over visited v of n(u, v) * sim(c, v)
* collab(u, c) = raw / max over u's candidates of raw (when that max is > 0)
* x(u)         = clip((mean nightly price of u - lo) / (hi - lo + 1e-9), 0, 1)
* affinity     = 1 - |x(u) - scaled(c)|, 0 when u has no price
* score        = 0.7 * collab + 0.3 * affinity

where lo and hi are the lowest and highest per-place mean nightly prices.
Users without stays get the most-stayed places instead.

Every table here is keyed by user, place, or a pair of places. Stays are
aggregated to one row per (user, place) before any join, so a user with a
huge number of stays contributes at most one row per catalogue place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.functions import parse_travel_date, round_half_up
from tripspark.operators.price_list import nearest_places
from tripspark.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small
from tripspark.session import ensure_checkpoint_dir

COLLAB_WEIGHT = 0.7
AFFINITY_WEIGHT = 0.3
# Added to the user-price denominator only, as in the scoring rule above.
USER_PRICE_EPSILON = 1e-9
# Places of one user that meet each other in one task.
PLACES_PER_BLOCK = 1000


def interactions(hotels: DataFrame, user_col: str = "userCode", place_col: str = "place") -> DataFrame:
    """(userCode, place, stays): stays per user and place; null users or places dropped."""
    return (
        hotels.where(F.col(user_col).isNotNull() & F.col(place_col).isNotNull())
        .groupBy(F.col(user_col).alias("userCode"), F.col(place_col).alias("place"))
        .agg(F.count(F.lit(1)).alias("stays"))
    )


def stay_summary(hotels: DataFrame) -> DataFrame:
    """(userCode, place, stays, price_sum, price_n): one pass over the stays.

    Null places stay as their own group so per-user prices still count those
    rows; every recommender table derives from this one aggregate.
    """
    return (
        hotels.where(F.col("userCode").isNotNull())
        .groupBy("userCode", "place")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.sum("price").alias("price_sum"),
            F.count("price").alias("price_n"),
        )
    )


class RecommenderInputs:
    """Interactions and price tables from one checkpointed stay summary.

    The summary (at most one row per user and place) is written to the
    session's checkpoint folder, so the several uses below read it instead of
    rescanning the stays, and lost executors do not force a recomputation.
    """

    def __init__(self, hotels: DataFrame):
        ensure_checkpoint_dir(hotels.sparkSession)
        self.summary = stay_summary(hotels).checkpoint()
        placed = self.summary.where(F.col("place").isNotNull())
        self.interactions = placed.select("userCode", "place", "stays")
        self.place_prices = placed.groupBy("place").agg(
            (F.sum("price_sum") / F.sum("price_n")).alias("avg_price"), F.sum("stays").alias("stays")
        )
        self.user_prices = self.summary.groupBy("userCode").agg(
            (F.sum("price_sum") / F.sum("price_n")).alias("avg_price")
        )


def catalogue(inter: DataFrame) -> DataFrame:
    """Distinct places with at least one stay."""
    return inter.select("place").distinct()


def place_catalogue(hotels: DataFrame) -> DataFrame:
    """(place, hotel, hotel_names, stays): each place's hotel, checking one hotel per place."""
    return (
        hotels.where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(
            F.min("name").alias("hotel"),
            F.count_distinct("name").alias("hotel_names"),
            F.count(F.lit(1)).alias("stays"),
        )
    )


def visit_pairs(inter: DataFrame, block: int = PLACES_PER_BLOCK) -> DataFrame:
    """(place, other, product): per user and two places they stayed at, place < other, the product of their stays.

    A user's places are cut into blocks of about ``block`` places, and every two
    blocks meet under a key of their own. So the pairs of one user who stayed
    almost everywhere are spread over many tasks, each with at most about
    ``block`` squared of them.
    """
    per_user = Window.partitionBy("userCode")
    blocks = F.ceil(F.count(F.lit(1)).over(per_user) / F.lit(block)).cast("int")
    cut = inter.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("place"), F.col("blocks")).cast("int"))
    # A row is the first of a pair of blocks (own, k) for k >= own, and the second of (k, own) for k <= own.
    first = cut.select(
        "userCode", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"), "place", "stays"
    )
    second = cut.select(
        "userCode",
        F.explode(F.sequence(F.lit(0), "own")).alias("i"),
        F.col("own").alias("j"),
        F.col("place").alias("other"),
        F.col("stays").alias("other_stays"),
    )
    return (
        first.join(second, ["userCode", "i", "j"])
        .where((F.col("i") < F.col("j")) | (F.col("place") < F.col("other")))
        .select(
            F.least("place", "other").alias("place"),
            F.greatest("place", "other").alias("other"),
            (F.col("stays") * F.col("other_stays")).alias("product"),
        )
    )


def shared_similarity(inter: DataFrame, block: int = PLACES_PER_BLOCK) -> DataFrame:
    """(place, other, similarity) for every ordered pair of places that some user visited both of.

    Co-stay dot products are summed over ``visit_pairs`` and mirrored
    afterwards. All other pairs have similarity 0, so rankings need only these.
    """
    dots = visit_pairs(inter, block).groupBy("place", "other").agg(F.sum("product").alias("dot"))
    dots = dots.unionByName(dots.select(F.col("other").alias("place"), F.col("place").alias("other"), "dot"))
    norms = inter.groupBy("place").agg(
        F.sqrt(F.sum((F.col("stays") * F.col("stays")).cast("double"))).alias("norm")
    )
    return (
        dots.join(norms, "place")
        .join(norms.select(F.col("place").alias("other"), F.col("norm").alias("other_norm")), "other")
        .select(
            "place",
            "other",
            F.least(F.lit(1.0), F.col("dot").cast("double") / (F.col("norm") * F.col("other_norm"))).alias("similarity"),
        )
    )


def place_similarity(inter: DataFrame) -> DataFrame:
    """(place, other, similarity) for every ordered pair of distinct catalogue places."""
    places = broadcast_if_small(catalogue(inter))
    pairs = places.crossJoin(places.select(F.col("place").alias("other"))).where(F.col("place") != F.col("other"))
    return pairs.join(shared_similarity(inter), ["place", "other"], "left").select(
        "place", "other", F.coalesce("similarity", F.lit(0.0)).alias("similarity")
    )


def place_avg_price(hotels: DataFrame) -> DataFrame:
    """(place, avg_price, stays): mean nightly price per place, not weighted by nights."""
    return (
        hotels.where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("stays"))
    )


def user_avg_price(hotels: DataFrame) -> DataFrame:
    """(userCode, avg_price): mean nightly price each user paid (rows without place count)."""
    return hotels.where(F.col("userCode").isNotNull()).groupBy("userCode").agg(F.avg("price").alias("avg_price"))


def price_bounds(place_prices: DataFrame) -> DataFrame:
    """One row: lo and hi, the lowest and highest per-place mean price."""
    return place_prices.agg(F.min("avg_price").alias("lo"), F.max("avg_price").alias("hi"))


def place_price_scaled(place_prices: DataFrame) -> DataFrame:
    """(place, avg_price, scaled): min-max scaled mean price; 0 everywhere when hi = lo."""
    priced = place_prices.where(F.col("avg_price").isNotNull())
    bounds = F.broadcast(price_bounds(priced))
    return priced.crossJoin(bounds).select(
        "place",
        "avg_price",
        F.when(F.col("hi") == F.col("lo"), F.lit(0.0))
        .otherwise((F.col("avg_price") - F.col("lo")) / (F.col("hi") - F.col("lo")))
        .alias("scaled"),
    )


def visited_sets(inter: DataFrame) -> DataFrame:
    """(userCode, visited): each user's set of visited places (at most the catalogue size)."""
    return inter.groupBy("userCode").agg(F.collect_set("place").alias("visited"))


def unvisited_places(inter: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """(userCode, place): catalogue places each user with stays never visited.

    ``places`` is the catalogue where ``inter`` holds only some users. Each
    user's visited set is bounded by the catalogue, which is broadcast after a
    size check; no anti-join shuffle of users x places is needed.
    """
    places = broadcast_if_small(catalogue(inter) if places is None else places)
    return (
        visited_sets(inter)
        .crossJoin(places)
        .where(~F.array_contains(F.col("visited"), F.col("place")))
        .select("userCode", "place")
    )


def collaborative_scores(inter: DataFrame, similarity: DataFrame, candidates: DataFrame) -> DataFrame:
    """(userCode, place, raw, collab) for every candidate (unvisited) place."""
    sims = similarity.where(F.col("similarity") > 0).select(
        F.col("other").alias("visited_place"), F.col("place"), "similarity"
    )
    raw = (
        inter.select("userCode", F.col("place").alias("visited_place"), "stays")
        .join(sims, "visited_place")
        .groupBy("userCode", "place")
        .agg(F.sum(F.col("stays") * F.col("similarity")).alias("raw"))
    )
    scored = candidates.join(raw, ["userCode", "place"], "left").withColumn(
        "raw", F.coalesce(F.col("raw"), F.lit(0.0))
    )
    best = F.max("raw").over(Window.partitionBy("userCode"))
    return scored.select(
        "userCode",
        "place",
        "raw",
        F.when(best > 0, F.col("raw") / best).otherwise(F.col("raw")).alias("collab"),
    )


def with_price_level(df: DataFrame, user_prices: DataFrame, scaled_prices: DataFrame) -> DataFrame:
    """``df`` (with userCode) plus x, the user's mean price on the scale of the places; null without a price."""
    bounds = F.broadcast(price_bounds(scaled_prices))
    x = F.least(
        F.lit(1.0),
        F.greatest(
            F.lit(0.0),
            (F.col("user_price") - F.col("lo")) / (F.col("hi") - F.col("lo") + F.lit(USER_PRICE_EPSILON)),
        ),
    )
    return (
        df.join(user_prices.select("userCode", F.col("avg_price").alias("user_price")), "userCode", "left")
        .crossJoin(bounds)
        .select(*df.columns, F.when(F.col("user_price").isNotNull(), x).alias("x"))
    )


def _affinity() -> Column:
    return F.coalesce(F.lit(1.0) - F.abs(F.col("x") - F.col("scaled")), F.lit(0.0))


def price_affinity(candidates: DataFrame, user_prices: DataFrame, scaled_prices: DataFrame) -> DataFrame:
    """Candidates plus x and affinity: closeness of a place's price level to the user's.

    Every candidate column is kept, so the affinity can be added to already
    scored candidates without a second join on (user, place).
    """
    scaled = broadcast_if_small(scaled_prices.select("place", "scaled"))
    return (
        with_price_level(candidates, user_prices, scaled_prices)
        .join(scaled, "place", "left")
        .select(*candidates.columns, "x", _affinity().alias("affinity"))
    )


def cold_start_places(users: DataFrame, inter: DataFrame, top_n: int = 3) -> DataFrame:
    """(userCode, rank, place, stays): the most-stayed places for users with no stays."""
    popular = (
        inter.groupBy("place")
        .agg(F.sum("stays").alias("stays"))
        .orderBy(F.col("stays").desc(), F.col("place").asc())
        .limit(top_n)
    )
    ranked = popular.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("stays").desc(), F.col("place").asc())).cast("int")
    )
    cold = (
        users.where(F.col("code").isNotNull())
        .select(F.col("code").alias("userCode"))
        .distinct()
        .join(inter.select("userCode").distinct(), "userCode", "left_anti")
    )
    return cold.crossJoin(F.broadcast(ranked)).select("userCode", "rank", "place", "stays")


def rank_places(
    inter: DataFrame,
    similarity: DataFrame,
    user_prices: DataFrame,
    scaled_prices: DataFrame,
    weights: tuple[float, float] = (COLLAB_WEIGHT, AFFINITY_WEIGHT),
    codes: DataFrame | None = None,
) -> DataFrame:
    """(userCode, place, score, rank) of every catalogue place a user has not visited.

    Best score first, rounded to 6 decimals, ties by place. With ``codes`` (a
    column userCode) only those users are scored; similarities, prices and the
    catalogue stay those of all users.
    """
    chosen = inter if codes is None else inter.join(codes.select("userCode").distinct(), "userCode", "left_semi")
    collab = collaborative_scores(chosen, similarity, unvisited_places(chosen, catalogue(inter)))
    w_collab, w_affinity = weights
    scored = price_affinity(collab, user_prices, scaled_prices).withColumn(
        "score", F.lit(w_collab) * F.col("collab") + F.lit(w_affinity) * F.col("affinity")
    )
    order = Window.partitionBy("userCode").orderBy(round_half_up("score", 6).desc(), F.col("place").asc())
    return scored.select("userCode", "place", "score", F.row_number().over(order).cast("int").alias("rank"))


def top_places(
    inter: DataFrame,
    similarity: DataFrame,
    user_prices: DataFrame,
    scaled_prices: DataFrame,
    top_n: int = 3,
    weights: tuple[float, float] = (COLLAB_WEIGHT, AFFINITY_WEIGHT),
    codes: DataFrame | None = None,
    max_places: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The first ``top_n`` rows per user of ``rank_places``, without scoring every place for every user.

    Only two kinds of places can be among them: those that share a visitor with
    a place the user visited, and of all others, which score by price alone, the
    ``top_n`` nearest to the user's price level. The latter come from a list of
    places sorted by price that every task holds. A catalogue of more than
    ``max_places`` is too large for that, and every place is ranked instead.
    """
    listed = catalogue(inter).join(scaled_prices.select("place", "scaled"), "place", "left")
    prices = [(r["place"], r["scaled"]) for r in listed.limit(max_places + 1).collect()]
    if len(prices) > max_places:
        ranked = rank_places(inter, similarity, user_prices, scaled_prices, weights, codes)
        return ranked.where(F.col("rank") <= top_n)
    chosen = inter if codes is None else inter.join(codes.select("userCode").distinct(), "userCode", "left_semi")
    # Each place also leads to itself, without a similarity: that marks what the user has visited.
    links = similarity.where(F.col("similarity") > 0).select(F.col("other").alias("from_place"), "place", "similarity")
    links = links.unionByName(
        catalogue(inter).select(F.col("place").alias("from_place"), "place", F.lit(None).cast("double").alias("similarity"))
    )
    if len(prices) ** 2 <= max_places:
        links = F.broadcast(links)
    # One shuffle by user serves all steps below.
    reached = (
        chosen.select("userCode", F.col("place").alias("from_place"), "stays")
        .repartition("userCode")
        .join(links, "from_place")
        .groupBy("userCode", "place")
        .agg(
            F.sum(F.col("stays") * F.col("similarity")).alias("raw"),
            (F.count_if(F.col("similarity").isNull()) > 0).alias("visited"),
        )
    )
    new = ~F.col("visited")
    per_user = reached.groupBy("userCode").agg(
        F.collect_list("place").alias("seen"),
        F.collect_list(F.when(new, F.struct("place", "raw"))).alias("linked"),
        F.max(F.when(new, F.col("raw"))).alias("best"),
    )
    w_collab, w_affinity = weights
    nearest = nearest_places(prices, top_n, w_affinity)(F.col("x"), F.col("seen"))
    others = F.transform(nearest, lambda place: F.struct(place.alias("place"), F.lit(0.0).alias("raw")))
    collab = F.when(F.col("best") > 0, F.col("raw") / F.col("best")).otherwise(F.lit(0.0))
    order = Window.partitionBy("userCode").orderBy(round_half_up("score", 6).desc(), F.col("place").asc())
    return (
        with_price_level(per_user, user_prices, scaled_prices)
        .select("userCode", "x", "best", F.inline(F.concat("linked", others)))
        .join(F.broadcast(scaled_prices.select("place", "scaled")), "place", "left")
        .select("userCode", "place", (F.lit(w_collab) * collab + F.lit(w_affinity) * _affinity()).alias("score"))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top_n)
    )


def recommend(
    users: DataFrame,
    hotels: DataFrame,
    top_n: int = 3,
    weights: tuple[float, float] = (COLLAB_WEIGHT, AFFINITY_WEIGHT),
    inputs: "RecommenderInputs | None" = None,
) -> DataFrame:
    """(userCode, rank, place, score, avg_price, source): top places per user.

    Users with stays (from ``users`` or only from ``hotels``) are ranked on
    their unvisited places by the blended score, rounded to 6 decimals, ties by
    place; ``source`` is ``collaborative``. Users in ``users`` with no stay get
    the most-stayed places with a null score and ``source`` ``popular``. Users
    who visited every place get no rows.
    """
    inputs = inputs or RecommenderInputs(hotels)
    return recommend_from_tables(
        users,
        inputs.interactions,
        shared_similarity(inputs.interactions),
        inputs.place_prices,
        inputs.user_prices,
        place_price_scaled(inputs.place_prices),
        top_n,
        weights,
    )


def recommend_from_tables(
    users: DataFrame,
    inter: DataFrame,
    similarity: DataFrame,
    place_prices: DataFrame,
    user_prices: DataFrame,
    scaled_prices: DataFrame,
    top_n: int = 3,
    weights: tuple[float, float] = (COLLAB_WEIGHT, AFFINITY_WEIGHT),
) -> DataFrame:
    """``recommend`` over already built recommender tables (fresh or stored)."""
    warm = top_places(inter, similarity, user_prices, scaled_prices, top_n, weights).select(
        "userCode", "rank", "place", "score", F.lit("collaborative").alias("source")
    )
    cold = cold_start_places(users, inter, top_n).select(
        "userCode", "rank", "place", F.lit(None).cast("double").alias("score"), F.lit("popular").alias("source")
    )
    prices = broadcast_if_small(place_prices.select("place", "avg_price"))
    return warm.unionByName(cold).join(prices, "place", "left").select(
        "userCode", "rank", "place", "score", "avg_price", "source"
    )


def recommend_for(codes: DataFrame, hotels: DataFrame, top_n: int = 3) -> DataFrame:
    """(userCode, places): the top places of each distinct code in ``codes`` (column userCode), best first.

    Only the listed users are scored, against similarities, prices and
    popularity of all users. A code without stays gets the most-stayed places;
    a user who visited every place gets an empty list.
    """
    codes = codes.where(F.col("userCode").isNotNull()).select("userCode").distinct()
    inputs = RecommenderInputs(hotels)
    inter = inputs.interactions
    scaled = place_price_scaled(inputs.place_prices)
    warm = top_places(inter, shared_similarity(inter), inputs.user_prices, scaled, top_n, codes=codes)
    cold = cold_start_places(codes.withColumnRenamed("userCode", "code"), inter, top_n)
    columns = ["userCode", "rank", "place"]
    lists = (
        warm.select(*columns)
        .unionByName(cold.select(*columns))
        .groupBy("userCode")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "place"))).alias("ranked"))
    )
    none = F.array().cast("array<string>")
    return codes.join(lists, "userCode", "left").select("userCode", F.coalesce("ranked.place", none).alias("places"))


def evaluate_rankings(hotels: DataFrame, cut: str, top_n: int = 3) -> DataFrame:
    """(method, users, hits, hit_rate, mrr): how well rankings from past stays foresee the next new place.

    Everything is learned from stays before ``cut``. Each user with such stays
    who later stays at a catalogue place new to them is evaluated on the first
    one (ties by place), ranked by the recommender's score (``hybrid``) and by
    number of stays (``popular``). Stays without a place or a readable date are
    left out. Without evaluated users, hit_rate and mrr are null.
    """
    stays = hotels.where(F.col("place").isNotNull()).withColumn("day", parse_travel_date("date"))
    day = F.lit(cut).cast("date")
    inputs = RecommenderInputs(stays.where(F.col("day") < day))
    inter = inputs.interactions
    targets = (
        stays.where(F.col("day") >= day)
        .groupBy("userCode", "place")
        .agg(F.min("day").alias("day"))
        .join(catalogue(inter), "place", "left_semi")
        .join(inter.select("userCode").distinct(), "userCode", "left_semi")
        .join(inter, ["userCode", "place"], "left_anti")
        .groupBy("userCode")
        .agg(F.min(F.struct("day", "place")).alias("first"))
        .select("userCode", F.col("first.place").alias("target"))
        .checkpoint()
    )
    by_stays = Window.partitionBy("userCode").orderBy(F.col("stays").desc(), F.col("place").asc())
    ranks = (
        rank_places(
            inter, shared_similarity(inter), inputs.user_prices, place_price_scaled(inputs.place_prices), codes=targets
        )
        .join(inputs.place_prices.select("place", "stays"), "place")
        .select("userCode", "place", F.col("rank").alias("hybrid"), F.row_number().over(by_stays).alias("popular"))
        .join(targets, "userCode")
        .where(F.col("place") == F.col("target"))
    )
    figures = [
        F.struct(
            F.lit(method).alias("method"),
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col(method) <= top_n).alias("hits"),
            F.avg((F.col(method) <= top_n).cast("double")).alias("hit_rate"),
            F.avg(F.lit(1.0) / F.col(method)).alias("mrr"),
        )
        for method in ("hybrid", "popular")
    ]
    return ranks.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def visit_history(users: DataFrame, inter: DataFrame) -> DataFrame:
    """(userCode, visited, visited_text, n_visited, n_catalogue) per distinct user code.

    ``visited`` lists places by stays descending, then place ascending.
    """
    per_user = inter.groupBy("userCode").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("stays")).alias("k"), F.col("place")))).alias("v")
    )
    size = catalogue(inter).agg(F.count(F.lit(1)).cast("int").alias("n_catalogue"))
    codes = users.where(F.col("code").isNotNull()).select(F.col("code").alias("userCode")).distinct()
    visited = F.coalesce(F.transform("v", lambda s: s["place"]), F.array().cast("array<string>"))
    return (
        codes.join(per_user, "userCode", "left")
        .crossJoin(F.broadcast(size))
        .withColumn("visited", visited)
        .select(
            "userCode",
            "visited",
            F.when(F.size("visited") > 0, F.array_join("visited", ", ")).otherwise(F.lit("none yet")).alias(
                "visited_text"
            ),
            F.size("visited").cast("int").alias("n_visited"),
            "n_catalogue",
        )
    )
