"""Member plans on hand-worked rows, and near names against plain edit distance."""

import random

from builders import posts
from muster.plans import achievements


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_next_award_is_the_lowest_threshold_above_the_value(spark):
    features = spark.createDataFrame([("a", "a", 25, 0), ("b", "b", 100, 3)], "pax_id string, pax string, m long, n long")
    catalog = spark.createDataFrame([("x25", 1, "m", 25), ("x50", 3, "m", 50), ("y50", 2, "m", 50), ("x100", 4, "m", 100),
                                     ("n4", 5, "n", 4), ("tag", 6, None, None), ("odd", 7, "unknown", 1)],
                                    "code string, position int, metric string, threshold long")
    assert rows(achievements.next_awards(features, catalog), "pax_id") == [("a", "m", "y50", 25, 25), ("b", "n", "n4", 3, 1)]


def edits(a, b):
    """Plain edit distance."""
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]
