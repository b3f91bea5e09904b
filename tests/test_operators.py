"""Components, as-of lookups and quantiles against plain searches."""

import datetime as dt
import random

import pytest

from starling.operators import components as C
from starling.operators.asof import last_seen_elsewhere
from starling.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("path", [[0, *range(400, 0, -1)], list(range(400)), random.Random(1).sample(range(400), 400)])
def test_rounds_grow_with_the_logarithm_of_a_path(spark, monkeypatch, path):
    staged, stage = [], C.stage
    monkeypatch.setattr(C, "stage", lambda df, label: staged.append(label) or stage(df, label))
    links = spark.createDataFrame([*zip(path, path[1:]), (1000, 1001), (1001, 1000)], "a bigint, b bigint")
    found = dict(map(tuple, C.connected_components(links).collect()))
    assert found == {**{i: 0 for i in path}, 1000: 1000, 1001: 1000}
    assert staged.count("offers") <= 12


def elsewhere(rows):
    out = []
    for key, place, day, value in rows:
        seen = [(d, v) for k, p, d, v in rows if None not in (key, place, day, k, p, d, v) and k == key and p != place and d < day]
        last = max((d for d, _ in seen), default=None)
        out.append((key, place, day, value, last, min((v for d, v in seen if d == last), default=None)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_last_seen_elsewhere(spark, seed):
    rng = random.Random(seed)
    pick = lambda values: rng.choice([*values, None])
    rows = [(pick([1, 1, 1, 2]), pick([1, 1, 1, 1, 2, 3]), dt.date(2022, 1, 1 + rng.randrange(25)) if rng.random() < 0.9 else None, pick(range(9))) for _ in range(150)]
    rows += [(7, 1, dt.date(2022, 1, d), d) for d in range(1, 9)] + [(7, 2, dt.date(2022, 1, 1), 5), (7, 2, dt.date(2022, 1, 20), 5)] + rows[:9]
    table = spark.createDataFrame(rows, "k int, p int, d date, v int")
    found = last_seen_elsewhere(table, "k", "p", "d", "v", ("last_day", "last_value"))
    assert sorted(map(tuple, found.collect()), key=repr) == elsewhere(rows)


def test_quantiles_equal_a_full_sort(spark):
    rng, percents = random.Random(4), (0, 1, 25, 50, 99, 100)
    rows = [("hot", rng.choice([rng.randrange(-(10**12), 10**12), 500, 501])) for _ in range(3000)]
    rows += [(None, 7), (None, None), ("one", -1), ("none", None), ("", 0), ("ends", 10**12 - 1), ("ends", 1 - 10**12)]
    found = {r.g: (r["count"], r.found) for r in exact_quantiles(spark.createDataFrame(rows, "g string, v bigint"), "g", "v", percents).collect()}
    for group in {g for g, _ in rows}:
        values = sorted(v for g, v in rows if g == group and v is not None)
        want = [values[max(1, -(-len(values) * p // 100)) - 1] for p in percents] if values else None
        assert found[group] == (len(values), want), group
