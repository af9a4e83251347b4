"""Jobs that follow one key's rows in order, with a key that holds most rows, against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators import edges, funnel, incidents, joins, scan

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("blocks", [1, 16])
def test_funnel_equals_a_loop_per_user(spark, blocks):
    rng = random.Random(blocks)
    actions = ["login", "view", "cart", "pay", "Login", " pay", None, "search"]
    rows = [(i, "hot" if rng.random() < 0.7 else f"u{rng.randrange(300)}", rng.choices(actions, [1, 3, 2, 2, 1, 1, 1, 40])[0], START + dt.timedelta(seconds=rng.randrange(400)))
            for i in range(3000)]
    want = {}
    steps = ["login", "view", "cart", "pay"]
    for _, user, action, ts in sorted(rows, key=lambda r: (r[3], r[0])):
        reached = want.setdefault(user, [])
        if len(reached) < 4 and action == steps[len(reached)]:
            reached.append(ts)
    df = spark.createDataFrame([(s, u, a, t.strftime("%Y-%m-%d %H:%M:%S")) for s, u, a, t in rows], "seq long, user_id string, action string, t string")
    found = funnel.step_times(df.withColumn("ts", F.to_timestamp("t")), "user_id", ["ts", "seq"], "action", steps, blocks=blocks)
    assert found.columns == ["user_id", "login_ts", "view_ts", "cart_ts", "pay_ts"]
    assert {r[0]: [t for t in r[1:] if t] for r in found.collect()} == want


def test_an_incident_over_many_blocks_comes_out_once(spark):
    temps = [70.0] + [80.0 + i % 30 for i in range(900)] + [None, float("nan"), 79.9, 80.0, 10.0, 99.0]
    rows = [(i, "s", 1000 - i, t) for i, t in enumerate(temps)] + [(5000, "t", 1, 90.0), (5001, "u", 1, 1.0)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temp double")
    layout = scan.measure(df, ["sensor_id"], F.col("seq"), 16)
    assert len(layout.hot[0][-1]) > 8
    assert sorted(map(tuple, incidents.incidents(df, blocks=16).collect())) == [
        ("s", 1, 900, 999, 100, 900, 300, 109.0, 903), ("s", 904, 904, 96, 96, 1, 0, 80.0, 905), ("s", 906, 906, 94, 94, 1, 0, 99.0, None),
        ("t", 5000, 5000, 1, 1, 1, 0, 90.0, None)]


def test_suggestions_with_a_person_that_all_follow(spark):
    rng = random.Random(5)
    listed = {(f"u{i}", "star") for i in range(400)} | {("star", f"u{rng.randrange(400)}") for _ in range(30)}
    listed |= {(f"u{rng.randrange(400)}", f"u{rng.randrange(400)}") for _ in range(1500)}
    of = defaultdict(set)
    for u, f in listed:
        of[u].add(f)
    want = set()
    for u in list(of):
        common = Counter(c for f in of[u] for c in of.get(f, ()) if c != u and c not in of[u])
        want |= {(u, r, c, n) for r, (c, n) in enumerate(sorted(common.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    df = spark.createDataFrame([*listed, *list(listed)[:50], ("u1", "")], "user string, friend string")
    assert {tuple(r) for r in edges.friend_suggestions(df, blocks=16).collect()} == want


def test_frequent_keys_are_dealt_over_tasks(spark):
    many = spark.range(4000).select(F.when(F.col("id") % 5 < 4, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    few = spark.createDataFrame([("hot", 1), ("hot", 2), ("4", 3), ("none", 4)], "k string, v int")
    assert joins.spread_join(many, few, "k", "id", blocks=16).count() == 2 * 3200 + 1
    layout = scan.measure(many, ["k"], F.xxhash64("id"), 16)
    sizes = [r["count"] for r in scan.with_blocks(many, ["k"], F.xxhash64("id"), layout).where("k = 'hot'").groupBy("_blk").count().collect()]
    assert len(sizes) >= 10 and max(sizes) < 800
