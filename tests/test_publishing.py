from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from tripspark.sources import store


def test_publishers_at_once_get_one_order(spark, scratch):
    names = [f"v{i}" for i in range(24)]
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda name: store.publish_version(spark, scratch, name), names))
    assert sorted(numbers) == list(range(1, 25))
    assert store.published_version(spark, scratch) == names[numbers.index(24)]


def test_an_unfinished_publication_is_passed_over(spark, scratch):
    assert store.published_version(spark, scratch) is None
    store.publish_version(spark, scratch, "first")
    Path(scratch, store.PUBLISHED, f"{2:012d}").touch()
    assert store.published_version(spark, scratch) == "first"
    assert store.publish_version(spark, scratch, "second") == 3
    assert store.published_version(spark, scratch) == "second"
