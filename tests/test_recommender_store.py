"""The stored recommender: versioned builds, published only when complete."""

from tripspark.plans import recommendations
from tripspark.sources import store


def test_rebuild_publishes_a_new_complete_version(spark, small_dir, scratch):
    root = f"{scratch}/rec"
    counts = {r["artifact"]: r["rows"] for r in recommendations.build_recommender(spark, small_dir, root).collect()}
    assert set(counts) == set(store.RECOMMENDER_TABLES)
    first = store.published_version(spark, root)
    assert counts["interactions"] == recommendations.user_place_interactions(spark, small_dir).count()
    assert counts["similarity"] == recommendations.place_similarity(spark, small_dir).count()

    # A build that stops after one table: its folder exists but is never published.
    half = store.new_version()
    spark.range(1).write.parquet(f"{store.version_path(root, half)}/interactions")
    assert store.published_version(spark, root) == first

    recommendations.build_recommender(spark, small_dir, root)
    second = store.published_version(spark, root)
    assert second not in (first, half)
    tables = store.load_recommender(spark, root)
    assert tables["catalogue"].count() == counts["catalogue"]
