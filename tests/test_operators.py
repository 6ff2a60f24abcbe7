"""Operators against brute-force versions on small generated inputs."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from fleetindex.operators import components
from fleetindex.operators.components import connected_components
from fleetindex.operators.intervals import merge_intervals, overlap_join
from fleetindex.operators.running_sum import exclusive_running_sum, row_numbers, running_aggregate

T0 = dt.datetime(2025, 5, 1)


def random_intervals(rng, n, devices, max_minutes):
    out = []
    for i in range(n):
        start = T0 + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        length = dt.timedelta(seconds=rng.randrange(1, max_minutes * 60))
        out.append((i, rng.choice(devices), start, start + length))
    # Odd rows: a multi-day interval, and exact ties on both ends.
    out.append((n, devices[0], T0, T0 + dt.timedelta(days=2, hours=3)))
    out.append((n + 1, devices[0], out[0][2], out[0][3]))
    return out


@pytest.mark.parametrize("bin_seconds", [60, 600, 86400])
def test_overlap_join_equals_brute_force(spark, bin_seconds):
    rng = random.Random(bin_seconds)
    left = random_intervals(rng, 120, ["A", "B", "C"], 90)
    right = random_intervals(rng, 300, ["A", "B", "D"], 12)
    ldf = spark.createDataFrame(left, "lid int, ldev string, ls timestamp_ntz, le timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid int, rdev string, rs timestamp_ntz, re timestamp_ntz")
    got = sorted(
        (r["lid"], r["rid"])
        for r in overlap_join(ldf, rdf, [("ldev", "rdev")], ("ls", "le"), ("rs", "re"), bin_seconds).collect()
    )
    expected = sorted(
        (a[0], b[0]) for a in left for b in right if a[1] == b[1] and a[2] < b[3] and a[3] > b[2]
    )
    assert got == expected


def long_intervals(first_id, devices):
    """Intervals at every bin level: days, months, decades and one spanning centuries."""
    spans = [
        dt.timedelta(days=3), dt.timedelta(days=40), dt.timedelta(days=900),
        dt.timedelta(days=365 * 30), dt.timedelta(days=365 * 700),
    ]
    out = []
    for i, length in enumerate(spans):
        start = T0 - length / 2
        out.append((first_id + i, devices[i % len(devices)], start, start + length))
    # Odd rows: a long interval that just misses the data, and a reversed one.
    out.append((first_id + 10, devices[0], T0 - dt.timedelta(days=5000), T0))
    out.append((first_id + 11, devices[0], T0 + dt.timedelta(days=500), T0))
    return out


@pytest.mark.parametrize("hint", [False, True])
def test_overlap_join_with_long_intervals_equals_brute_force(spark, hint):
    rng = random.Random(7)
    left = random_intervals(rng, 80, ["A", "B"], 90) + long_intervals(1000, ["A", "B"])
    right = random_intervals(rng, 200, ["A", "B"], 10) + long_intervals(2000, ["B", "A"])
    ldf = spark.createDataFrame(left, "lid int, ldev string, ls timestamp_ntz, le timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid int, rdev string, rs timestamp_ntz, re timestamp_ntz")
    hints = {"left_max_seconds": 400 * 365 * 86400} if hint else {}
    pairs = overlap_join(ldf, rdf, [("ldev", "rdev")], ("ls", "le"), ("rs", "re"), 600, **hints)
    got = sorted((r["lid"], r["rid"]) for r in pairs.collect())
    # Reversed intervals hold no time and take no part.
    expected = sorted(
        (a[0], b[0]) for a in left for b in right
        if a[2] < a[3] and b[2] < b[3] and a[1] == b[1] and a[2] < b[3] and a[3] > b[2]
    )
    assert got == expected
    assert set(pairs.columns) == {"lid", "ldev", "ls", "le", "rid", "rdev", "rs", "re"}


def brute_merge(rows, gap):
    out = []
    by_key = {}
    for k, s, e in rows:
        by_key.setdefault(k, []).append((s, e))
    for k, spans in by_key.items():
        spans.sort()
        cur = None
        for s, e in spans:
            if cur is None or s > cur[1] + dt.timedelta(seconds=gap):
                if cur:
                    out.append((k, *cur))
                cur = [s, e, 1]
            else:
                cur[1] = max(cur[1], e)
                cur[2] += 1
        out.append((k, *cur))
    return sorted(tuple(x) for x in out)


@pytest.mark.parametrize("gap", [0, 300])
def test_merge_intervals_equals_brute_force(spark, gap):
    rng = random.Random(gap)
    rows = [(d, s, e) for _, d, s, e in random_intervals(rng, 400, ["A", "B"], 30)]
    rows += rows[:40]  # exact repeats tie on start and end
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")
    got = sorted(
        (r["k"], r["s"], r["e"], r["n"])
        for r in merge_intervals(df, ["k"], "s", "e", gap_seconds=gap).collect()
    )
    assert got == brute_merge(rows, gap)


@pytest.mark.parametrize("gap", [0, 120])
def test_merge_intervals_with_a_hot_key_and_ties(spark, gap):
    rng = random.Random(11 + gap)
    rows = []
    for i in range(3000):
        k = "hot" if i % 20 else f"k{i % 3}"
        s = T0 + dt.timedelta(minutes=rng.randrange(0, 3000))
        rows.append((k, s, s + dt.timedelta(minutes=rng.choice([0, 1, 10]))))
    # Odd rows: runs of exact ties, and zero-length intervals at a chain's end.
    rows += rows[:500] + [(k, e, e) for k, _, e in rows[:50]]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")
    got = sorted(
        (r["k"], r["s"], r["e"], r["n"])
        for r in merge_intervals(df, ["k"], "s", "e", gap_seconds=gap).collect()
    )
    assert got == brute_merge(rows, gap)
    chains = merge_intervals(df, ["k"], "s", "e", gap_seconds=gap).filter("k = 'hot'").orderBy("s")
    assert [r["chain"] for r in chains.collect()] == list(range(1, chains.count() + 1))


def test_keyed_running_max_and_numbers_with_a_hot_key(spark):
    rng = random.Random(4)
    # Key "hot" holds most rows, so it spans several ranges.
    rows = [("hot" if i % 10 else f"k{i % 7}", i, rng.randrange(0, 10_000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, o int, v bigint")
    got = running_aggregate(df, ["k"], ["o"], "v", "m", op="max", num_ranges=8)
    got = row_numbers(got, ["k"], [F.col("o").desc()], "n").collect()
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(k, []).append((o, v))
    expected_max, expected_n = {}, {}
    for k, items in by_key.items():
        best = None
        for o, v in items:
            expected_max[(k, o)] = best
            best = v if best is None else max(best, v)
        for n, (o, _) in enumerate(sorted(items, reverse=True), start=1):
            expected_n[(k, o)] = n
    for r in got:
        assert r["m"] == expected_max[(r["k"], r["o"])]
        assert r["n"] == expected_n[(r["k"], r["o"])]


def test_row_numbers_of_distinct_rows_with_a_hot_key(spark):
    rng = random.Random(5)
    base = [("hot" if i % 5 else f"k{i % 3}", rng.randrange(0, 300), float(rng.randrange(0, 4))) for i in range(1500)]
    # Odd rows: many exact repeats, and -0.0 beside 0.0, which compare equal.
    rows = base + base[:700] + [("hot", 5, -0.0), ("hot", 5, 0.0)]
    df = spark.createDataFrame(rows, "k string, o int, x double")
    got = row_numbers(df, ["k"], ["o", "x"], "n", distinct_rows=True).collect()
    distinct = sorted({(k, o, x + 0.0) for k, o, x in rows})
    expected, counter = {}, {}
    for k, o, x in distinct:
        counter[k] = counter.get(k, 0) + 1
        expected[(k, o, x)] = counter[k]
    assert len(got) == len(distinct)
    assert {(r["k"], r["o"], r["x"] + 0.0): r["n"] for r in got} == expected


def test_null_keys_are_a_key_of_their_own(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        k = None if i % 3 == 0 else ("a" if i % 3 == 1 else "b")
        s = T0 + dt.timedelta(minutes=rng.randrange(0, 600))
        rows.append((k, s, s + dt.timedelta(minutes=rng.choice([1, 10]))))
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")

    def keyed(t):
        return ("" if t[0] is None else t[0], *t[1:])

    got = sorted(
        keyed((r["k"], r["s"], r["e"], r["n"])) for r in merge_intervals(df, ["k"], "s", "e").collect()
    )
    assert got == sorted(keyed(t) for t in brute_merge([keyed(r) for r in rows], 0))
    numbered = row_numbers(df, ["k"], ["s", "e"], "n").collect()
    assert len(numbered) == len(rows)
    for k in (None, "a", "b"):
        ns = sorted(r["n"] for r in numbered if r["k"] == k)
        assert ns == list(range(1, sum(1 for r in rows if r[0] == k) + 1))


def test_running_sum_equals_cumulative_sum(spark):
    rng = random.Random(3)
    rows = [(i, T0 + dt.timedelta(minutes=rng.randrange(0, 50)), rng.randrange(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz, v bigint")
    got = {r["id"]: r["before"] for r in exclusive_running_sum(df, "v", ["ts", "id"], "before", 7).collect()}
    total = 0
    for i, _, v in sorted(rows, key=lambda r: (r[1], r[0])):
        assert got[i] == total
        total += v


def test_overlap_join_is_not_merged_into_few_tasks(spark):
    rows = spark.range(5000).selectExpr(
        "id", "concat('d', id % 3) AS dev", "timestamp_ntz'2025-05-01' + make_dt_interval(0, 0, id) AS s", "timestamp_ntz'2025-05-01' + make_dt_interval(0, 0, id + 1) AS e"
    )
    left, right = (rows.select(*[F.col(c).alias(side + c) for c in rows.columns]) for side in "lr")
    joined = overlap_join(left.hint("merge"), right, [("ldev", "rdev")], ("ls", "le"), ("rs", "re"), right_id="rid")
    assert joined.count() == 5000
    assert joined.rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    ids = random.Random(4).sample(range(10**6), 3000)
    pairs = [(n, i) for i, n in enumerate(ids)] + [(n, i + 1) for i, n in enumerate(ids)]
    rounds, state = [], components._state
    monkeypatch.setattr(components, "_state", lambda links: rounds.append(1) or state(links))
    got = connected_components(spark.createDataFrame(pairs, "node bigint, item bigint"), "node", "item")
    assert {(r["node"], r["component"]) for r in got.collect()} == {(n, min(ids)) for n in ids}
    assert len(rounds) <= 12


def test_connected_components_equal_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(0, 300), f"k{rng.randrange(0, 260)}") for _ in range(350)]
    # A long chain: node i shares an item with node i + 1.
    pairs += [(1000 + i, f"chain{i}") for i in range(60)] + [(1001 + i, f"chain{i}") for i in range(60)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = {}
    for n, i in pairs:
        by_item.setdefault(i, []).append(n)
    for nodes in by_item.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            parent[max(a, b)] = min(a, b)
    df = spark.createDataFrame(pairs, "node bigint, item string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "item").collect()}
    members = {}
    for n, _ in pairs:
        members.setdefault(find(n), set()).add(n)
    expected = {n: min(members[find(n)]) for n, _ in pairs}
    assert got == expected
