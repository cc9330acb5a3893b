"""Share shifts against trying every cut, and on planted shifts and steady series."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from quarry.operators.shifts import best_cut
from quarry.plans.posts import label_shift_days


def by_trying_all(hits, tries):
    def score(a, b):
        n, k = sum(tries[a:b]), sum(hits[a:b])
        return sum(x * math.log(x / n) for x in (k, n - k) if x)
    days, price = len(tries), 2 * math.log(sum(tries))
    cuts = [(0, *c) for r in range(days) for c in combinations(range(1, days), r)]
    rated = [(sum(score(a, b) for a, b in zip(c, (*c[1:], days))) - price * (len(c) - 1), c) for c in cuts]
    top = max(s for s, _ in rated)
    return list(min((c for s, c in rated if s > top - 1e-9), key=lambda c: (len(c), c)))


def test_cuts_equal_the_best_of_all():
    rng = random.Random(3)
    for _ in range(150):
        tries = [rng.choice([1, 2, 10, 40]) for _ in range(rng.randint(1, 9))]
        hits = [rng.choice([0, n, n // 2]) for n in tries]
        assert best_cut(hits, tries) == by_trying_all(hits, tries), (hits, tries)


def test_a_planted_shift_is_found_and_a_steady_share_is_one_stretch(spark, tmp_path):
    # Made-up posts: community 'a' turns from a tenth to nine tenths on day 30; 'b' stays at a half; other labels don't count.
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(c, start + dt.timedelta(days=d, minutes=n), "1" if n < ones else "0") for d in range(60) for c, ones in (("a", 1 if d < 30 else 9), ("b", 5)) for n in range(10)]
    rows += [("a", start + dt.timedelta(days=100), None), ("c", start, " 1"), ("B", start, "1")]
    spark.createDataFrame(rows, "community string, created_at timestamp, label string").write.parquet(f"{tmp_path}/posts.parquet")
    day = start.date()
    later = [day + dt.timedelta(days=d) for d in (29, 30, 59)]
    assert sorted(map(tuple, label_shift_days(spark, str(tmp_path)).collect())) == [
        ("B", day, day, 1, 1.0), ("a", day, later[0], 300, 0.1), ("a", later[1], later[2], 300, pytest.approx(0.9)), ("b", day, later[2], 600, 0.5)]
