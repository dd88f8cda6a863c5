"""Places nearest to a user's price level, from a price list held by every task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import islice

import pandas as pd
from pyspark.sql import functions as F

# Scores are compared after rounding to 6 decimals, so a place may tie with one this much better.
ROUNDING = 2e-6


def nearest_places(prices: list[tuple[str, float | None]], top_n: int, weight: float) -> Callable:
    """A function of (x, seen) columns that lists, per row, the places not in ``seen`` that are nearest to x.

    ``prices`` holds (place, scaled price or None). A place scores
    ``weight * (1 - |x - price|)``, or 0 where x or the price is missing. The
    list holds the ``top_n`` best by score rounded to 6 decimals and then by
    name, and perhaps a few more that come close to them. It is found by walking
    outwards from x over the distinct prices, so its cost grows with ``top_n``
    and the places seen, not with the number of places.
    """
    names = sorted(place for place, _ in prices)
    unpriced = sorted(place for place, price in prices if price is None)
    groups: dict[float, list[str]] = {}
    for place, price in sorted((p for p in prices if p[1] is not None), key=lambda p: (p[1], p[0])):
        groups.setdefault(price, []).append(place)
    levels = list(groups)

    def nearest(x: float, seen: set[str]) -> list[str]:
        def unseen(places: list[str]) -> list[str]:
            return list(islice((p for p in places if p not in seen), top_n))

        if len(seen) >= len(names):
            return []
        if x != x:
            return unseen(names)
        found: list[str] = []
        floor = float("-inf")
        high = bisect_left(levels, x)
        low = high - 1
        while low >= 0 or high < len(levels):
            if high == len(levels) or (low >= 0 and x - levels[low] <= levels[high] - x):
                level, low = levels[low], low - 1
            else:
                level, high = levels[high], high + 1
            score = weight * (1.0 - abs(x - level))
            if score < floor:
                return found
            found += unseen(groups[level])
            if len(found) >= top_n and floor == float("-inf"):
                floor = score - ROUNDING
        return found + unseen(unpriced)

    @F.pandas_udf("array<string>")
    def listed(x: pd.Series, seen: pd.Series) -> pd.Series:
        return pd.Series([nearest(value, set(places)) for value, places in zip(x.astype(float), seen)], dtype=object)

    return listed
