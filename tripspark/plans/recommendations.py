"""Recommender jobs over the hotels (and users) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators import recommender as R
from tripspark.operators.insights import lookup_users
from tripspark.plans.features import DUCKDB_TRAVEL_DATE
from tripspark.session import run_folder
from tripspark.sources.tables import read_table

# Reference SQL (DuckDB dialect) over the raw `users` and `hotels` tables.
INTERACTIONS_SQL = """
SELECT userCode, place, COUNT(*) AS stays
FROM hotels WHERE place IS NOT NULL AND userCode IS NOT NULL
GROUP BY userCode, place
"""

PLACE_AVG_PRICE_SQL = """
SELECT place, AVG(price) AS avg_price, COUNT(*) AS stays
FROM hotels WHERE place IS NOT NULL GROUP BY place
"""

USER_AVG_HOTEL_PRICE_SQL = """
SELECT userCode, AVG(price) AS avg_price FROM hotels GROUP BY userCode
"""

PLACE_PRICE_SCALED_SQL = """
WITH p AS (SELECT place, AVG(price) AS avg_price FROM hotels WHERE place IS NOT NULL GROUP BY place),
q AS (SELECT * FROM p WHERE avg_price IS NOT NULL),
b AS (SELECT MIN(avg_price) AS lo, MAX(avg_price) AS hi FROM q)
SELECT place, avg_price, CASE WHEN hi = lo THEN 0.0 ELSE (avg_price - lo) / (hi - lo) END AS scaled
FROM q, b
"""

PLACE_CATALOGUE_SQL = """
SELECT place, MIN(name) AS hotel, COUNT(DISTINCT name) AS hotel_names, COUNT(*) AS stays
FROM hotels WHERE place IS NOT NULL GROUP BY place
"""

PLACE_SIMILARITY_SQL = """
WITH n AS (SELECT userCode, place, COUNT(*) AS stays FROM hotels
           WHERE place IS NOT NULL AND userCode IS NOT NULL GROUP BY userCode, place),
norms AS (SELECT place, SQRT(SUM(CAST(stays * stays AS DOUBLE))) AS norm FROM n GROUP BY place),
dots AS (SELECT a.place AS place, b.place AS other, SUM(a.stays * b.stays) AS dot
         FROM n a JOIN n b ON a.userCode = b.userCode AND a.place <> b.place GROUP BY 1, 2)
SELECT p.place, q.place AS other,
       LEAST(1.0, COALESCE(CAST(d.dot AS DOUBLE), 0.0) / (p.norm * q.norm)) AS similarity
FROM norms p JOIN norms q ON p.place <> q.place
LEFT JOIN dots d ON d.place = p.place AND d.other = q.place
"""

UNVISITED_PLACES_SQL = """
WITH n AS (SELECT DISTINCT userCode, place FROM hotels WHERE place IS NOT NULL AND userCode IS NOT NULL),
c AS (SELECT DISTINCT place FROM n), u AS (SELECT DISTINCT userCode FROM n)
SELECT u.userCode, c.place FROM u CROSS JOIN c
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.userCode = u.userCode AND n.place = c.place)
"""

COLD_START_PLACES_SQL = """
WITH n AS (SELECT userCode, place, COUNT(*) AS stays FROM hotels
           WHERE place IS NOT NULL AND userCode IS NOT NULL GROUP BY userCode, place),
pop AS (SELECT place, SUM(stays) AS stays FROM n GROUP BY place),
top AS (SELECT place, stays, CAST(ROW_NUMBER() OVER (ORDER BY stays DESC, place) AS INTEGER) AS rank FROM pop),
cold AS (SELECT DISTINCT code AS userCode FROM users WHERE code IS NOT NULL
         AND code NOT IN (SELECT userCode FROM n))
SELECT cold.userCode, top.rank, top.place, top.stays FROM cold, top WHERE top.rank <= 3
"""

_SCORE_CTES = """
n AS (SELECT userCode, place, COUNT(*) AS stays FROM hotels
      WHERE place IS NOT NULL AND userCode IS NOT NULL GROUP BY userCode, place),
c AS (SELECT DISTINCT place FROM n), u AS (SELECT DISTINCT userCode FROM n),
cand AS (SELECT u.userCode, c.place FROM u CROSS JOIN c
         WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.userCode = u.userCode AND n.place = c.place)),
norms AS (SELECT place, SQRT(SUM(CAST(stays * stays AS DOUBLE))) AS norm FROM n GROUP BY place),
dots AS (SELECT a.place AS place, b.place AS other, SUM(a.stays * b.stays) AS dot
         FROM n a JOIN n b ON a.userCode = b.userCode AND a.place <> b.place GROUP BY 1, 2),
sim AS (SELECT d.place, d.other, LEAST(1.0, CAST(d.dot AS DOUBLE) / (p.norm * q.norm)) AS similarity
        FROM dots d JOIN norms p ON p.place = d.place JOIN norms q ON q.place = d.other),
raw AS (SELECT cand.userCode, cand.place,
               COALESCE(SUM(n.stays * sim.similarity), 0.0) AS raw
        FROM cand LEFT JOIN n ON n.userCode = cand.userCode
        LEFT JOIN sim ON sim.place = cand.place AND sim.other = n.place
        GROUP BY cand.userCode, cand.place),
collab AS (SELECT userCode, place, raw,
                  CASE WHEN MAX(raw) OVER (PARTITION BY userCode) > 0
                       THEN raw / MAX(raw) OVER (PARTITION BY userCode) ELSE raw END AS collab
           FROM raw),
pp AS (SELECT place, AVG(price) AS avg_price FROM hotels WHERE place IS NOT NULL GROUP BY place),
b AS (SELECT MIN(avg_price) AS lo, MAX(avg_price) AS hi FROM pp WHERE avg_price IS NOT NULL),
sc AS (SELECT place, avg_price, CASE WHEN hi = lo THEN 0.0 ELSE (avg_price - lo) / (hi - lo) END AS scaled
       FROM pp, b WHERE avg_price IS NOT NULL),
up AS (SELECT userCode, AVG(price) AS a FROM hotels GROUP BY userCode),
aff AS (SELECT cand.userCode, cand.place,
               CASE WHEN up.a IS NULL THEN NULL
                    ELSE LEAST(1.0, GREATEST(0.0, (up.a - b.lo) / (b.hi - b.lo + 1e-9))) END AS x,
               sc.scaled
        FROM cand LEFT JOIN up ON up.userCode = cand.userCode LEFT JOIN sc ON sc.place = cand.place, b)
"""

COLLABORATIVE_SCORES_SQL = "WITH " + _SCORE_CTES + "SELECT userCode, place, raw, collab FROM collab"

PRICE_AFFINITY_SQL = (
    "WITH " + _SCORE_CTES + "SELECT userCode, place, x, COALESCE(1.0 - ABS(x - scaled), 0.0) AS affinity FROM aff"
)

RECOMMEND_PLACES_SQL = (
    "WITH "
    + _SCORE_CTES
    + """,
scored AS (SELECT collab.userCode, collab.place,
                  0.7 * collab.collab + 0.3 * COALESCE(1.0 - ABS(aff.x - aff.scaled), 0.0) AS score
           FROM collab JOIN aff ON aff.userCode = collab.userCode AND aff.place = collab.place),
warm AS (SELECT userCode, CAST(ROW_NUMBER() OVER (PARTITION BY userCode
                ORDER BY FLOOR(score * 1000000 + 0.5) DESC, place) AS INTEGER) AS rank,
                place, score, 'collaborative' AS source FROM scored),
pop AS (SELECT place, SUM(stays) AS stays FROM n GROUP BY place),
top AS (SELECT place, CAST(ROW_NUMBER() OVER (ORDER BY stays DESC, place) AS INTEGER) AS rank FROM pop),
cold AS (SELECT DISTINCT code AS userCode FROM users WHERE code IS NOT NULL
         AND code NOT IN (SELECT userCode FROM n)),
allrows AS (SELECT userCode, rank, place, score, source FROM warm WHERE rank <= 3
            UNION ALL
            SELECT cold.userCode, top.rank, top.place, CAST(NULL AS DOUBLE), 'popular' FROM cold, top WHERE top.rank <= 3)
SELECT allrows.userCode, allrows.rank, allrows.place, allrows.score, pp.avg_price, allrows.source
FROM allrows LEFT JOIN pp ON pp.place = allrows.place
"""
)

RECOMMEND_FOR_USERS_SQL = f"""
WITH ranked AS ({RECOMMEND_PLACES_SQL}),
codes AS (SELECT DISTINCT userCode FROM hotels WHERE place IS NOT NULL ORDER BY userCode LIMIT 5)
SELECT codes.userCode, COALESCE(LIST(place ORDER BY rank) FILTER (WHERE place IS NOT NULL), []) AS places
FROM codes LEFT JOIN ranked ON ranked.userCode = codes.userCode GROUP BY codes.userCode
"""

EVALUATE_RECOMMENDER_SQL = (
    f"""
WITH dated AS (SELECT userCode, place, price, {DUCKDB_TRAVEL_DATE} AS day FROM hotels WHERE place IS NOT NULL),
history AS (SELECT * FROM dated WHERE day < DATE '2020-01-01'),
"""
    + _SCORE_CTES.replace("FROM hotels", "FROM history")
    + """,
targets AS (SELECT DISTINCT ON (dated.userCode) dated.userCode, dated.place
            FROM dated JOIN cand ON cand.userCode = dated.userCode AND cand.place = dated.place
            WHERE day >= DATE '2020-01-01' ORDER BY dated.userCode, day, dated.place),
pop AS (SELECT place, SUM(stays) AS stays FROM n GROUP BY place),
ranked AS (SELECT collab.userCode, collab.place,
                  ROW_NUMBER() OVER (PARTITION BY collab.userCode ORDER BY FLOOR(1000000 * (0.7 * collab.collab
                      + 0.3 * COALESCE(1.0 - ABS(aff.x - aff.scaled), 0.0)) + 0.5) DESC, collab.place) AS hybrid,
                  ROW_NUMBER() OVER (PARTITION BY collab.userCode ORDER BY pop.stays DESC, collab.place) AS popular
           FROM collab JOIN aff ON aff.userCode = collab.userCode AND aff.place = collab.place
           JOIN pop ON pop.place = collab.place),
hit AS (SELECT hybrid, popular FROM ranked JOIN targets USING (userCode, place))
SELECT 'hybrid' AS method, COUNT(*) AS users, COUNT(*) FILTER (WHERE hybrid <= 3) AS hits,
       AVG(CAST(hybrid <= 3 AS DOUBLE)) AS hit_rate, AVG(1.0 / hybrid) AS mrr FROM hit
UNION ALL
SELECT 'popular', COUNT(*), COUNT(*) FILTER (WHERE popular <= 3), AVG(CAST(popular <= 3 AS DOUBLE)), AVG(1.0 / popular) FROM hit
"""
)

VISIT_HISTORY_SQL = """
WITH n AS (SELECT userCode, place, COUNT(*) AS stays FROM hotels
           WHERE place IS NOT NULL AND userCode IS NOT NULL GROUP BY userCode, place),
v AS (SELECT userCode, LIST(place ORDER BY stays DESC, place) AS visited FROM n GROUP BY userCode),
k AS (SELECT CAST(COUNT(DISTINCT place) AS INTEGER) AS n_catalogue FROM n),
codes AS (SELECT DISTINCT code AS userCode FROM users WHERE code IS NOT NULL)
SELECT codes.userCode, COALESCE(v.visited, []) AS visited,
       CASE WHEN v.visited IS NULL THEN 'none yet' ELSE ARRAY_TO_STRING(v.visited, ', ') END AS visited_text,
       CAST(COALESCE(LEN(v.visited), 0) AS INTEGER) AS n_visited, k.n_catalogue
FROM codes LEFT JOIN v ON v.userCode = codes.userCode, k
"""


def _hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotels")


def user_place_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per (user, place): the recommender's implicit feedback."""
    return R.interactions(_hotels(spark, data_dir))


def place_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every ordered pair of catalogue places."""
    return R.place_similarity(R.interactions(_hotels(spark, data_dir)))


def place_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly price and stays per place."""
    return R.place_avg_price(_hotels(spark, data_dir))


def user_avg_hotel_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly price per traveller."""
    return R.user_avg_price(_hotels(spark, data_dir))


def place_price_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-place mean price min-max scaled to [0, 1]."""
    return R.place_price_scaled(R.place_avg_price(_hotels(spark, data_dir)))


def place_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue places with their hotel and a one-hotel-per-place check."""
    return R.place_catalogue(_hotels(spark, data_dir))


def cold_start_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-stayed places for every user without stays."""
    users = read_table(spark, data_dir, "users")
    return R.cold_start_places(users, R.interactions(_hotels(spark, data_dir)))


def unvisited_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue places each traveller with stays has not visited."""
    return R.unvisited_places(R.interactions(_hotels(spark, data_dir)))


def collaborative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay-weighted similarity of each candidate place to the user's visits."""
    inter = R.interactions(_hotels(spark, data_dir))
    return R.collaborative_scores(inter, R.place_similarity(inter), R.unvisited_places(inter))


def price_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness of each candidate place's price level to the user's spend."""
    hotels = _hotels(spark, data_dir)
    inter = R.interactions(hotels)
    scaled = R.place_price_scaled(R.place_avg_price(hotels))
    return R.price_affinity(R.unvisited_places(inter), R.user_avg_price(hotels), scaled).select(
        "userCode", "place", "x", "affinity"
    )


def recommend_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three places per user: blended score for travellers, popular places otherwise."""
    return R.recommend(read_table(spark, data_dir, "users"), _hotels(spark, data_dir))


def recommend_for_users(
    spark: SparkSession, data_dir: str, codes: list[int] | None = None, top_n: int = 3
) -> DataFrame:
    """Top places of chosen users, as a dashboard asks for its selected user.

    Without ``codes``, the five users with stays that have the lowest codes.
    """
    hotels = _hotels(spark, data_dir)
    if codes is None:
        chosen = hotels.where(F.col("place").isNotNull()).select("userCode").distinct().orderBy("userCode").limit(5)
    else:
        chosen = spark.createDataFrame([(c,) for c in codes], "userCode bigint")
    return R.recommend_for(chosen, hotels, top_n)


def evaluate_recommender(spark: SparkSession, data_dir: str, cut: str = "2020-01-01") -> DataFrame:
    """How often the top three foresee a traveller's next new place, against popular places."""
    return R.evaluate_rankings(_hotels(spark, data_dir), cut)


def visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visited places, most stays first, with catalogue size."""
    users = read_table(spark, data_dir, "users")
    return R.visit_history(users, R.interactions(_hotels(spark, data_dir)))


def user_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: identity, visit history and the recommended places with prices."""
    users = read_table(spark, data_dir, "users")
    hotels = _hotels(spark, data_dir)
    inputs = R.RecommenderInputs(hotels)
    inter = inputs.interactions
    codes = users.select("code").where(F.col("code").isNotNull()).distinct()
    ident = lookup_users(users, codes).withColumnRenamed("code", "userCode")
    history = R.visit_history(users, inter).select("userCode", "visited_text", "n_visited")
    recs = (
        R.recommend(users, hotels, inputs=inputs)
        .groupBy("userCode")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "place", "avg_price"))).alias("r"))
        .select(
            "userCode",
            F.transform("r", lambda s: s["place"]).alias("recommended"),
            F.transform("r", lambda s: s["avg_price"]).alias("recommended_prices"),
        )
    )
    out = history.join(ident, "userCode", "left").join(recs, "userCode", "left")
    recommended = F.coalesce(F.col("recommended"), F.array().cast("array<string>"))
    prices = F.coalesce(F.col("recommended_prices"), F.array().cast("array<double>"))
    return out.select(
        "userCode",
        "name",
        "company",
        "age",
        "visited_text",
        "n_visited",
        recommended.alias("recommended"),
        prices.alias("recommended_prices"),
        F.when(F.size(recommended) > 0, F.lit(None).cast("string"))
        .otherwise(F.lit("No new places to recommend"))
        .alias("message"),
    )


def build_recommender(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the six recommender tables to a new versioned folder; return their row counts.

    The tables land in ``<out>/versions/<id>/<name>``; ``<out>/current`` (an
    appended pointer log) names the new version only after all six are
    written, so a reader never sees a half-built recommender.
    """
    from tripspark.sources.store import publish_version, write_recommender

    hotels = _hotels(spark, data_dir)
    root = out or run_folder(spark, "recommender", "hotels-" + _fingerprint(data_dir))
    version, counts = write_recommender(spark, hotels, root)
    publish_version(spark, root, version)
    return spark.createDataFrame(list(counts.items()), "artifact string, rows bigint")


def recommend_from_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Top three places per user served from the published recommender tables.

    Builds and publishes the recommender from hotels when none is published
    under ``out`` yet, then ranks from the stored tables, the way a serving
    application reads them, instead of recomputing them from the stays.
    """
    from tripspark.sources.store import load_recommender, published_version

    root = out or run_folder(spark, "recommender", "hotels-" + _fingerprint(data_dir))
    if published_version(spark, root) is None:
        build_recommender(spark, data_dir, root)
    t = load_recommender(spark, root)
    return R.recommend_from_tables(
        read_table(spark, data_dir, "users"),
        t["interactions"],
        t["similarity"],
        t["place_prices"],
        t["user_prices"],
        t["scaled_prices"],
    )


def _fingerprint(path: str) -> str:
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
