"""Distributed ordered scans against plain Python."""

import datetime as dt
import random

from wikistow.functions.scans import global_rank, running_max_before, running_sum
from wikistow.operators import audits


def test_global_rank_and_running_max(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 50), rnd.randint(0, 1000)) for i in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "id long, g long, v long")
    ranked = {r.id: r.seq for r in global_rank(df, ["g", "id"], partitions=5).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert ranked == {r[0]: i + 1 for i, r in enumerate(order)}
    got = {r.id: r.m for r in running_max_before(df, ["id"], "v", "m", partitions=5).collect()}
    best, want = None, {}
    for i, _, v in sorted(rows):
        want[i] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_running_sum_across_chunks(spark):
    rows = [(g, o, (o * 7 + g) % 5) for g in range(3) for o in range(0, 300, 3)]
    df = spark.createDataFrame(rows, "g int, o int, v int")
    got = {(r.g, r.o): r.s for r in running_sum(df, ["g"], "o", {"s": "v"}, chunk_bits=4).collect()}
    want = {}
    for g in range(3):
        total = 0
        for o in range(0, 300, 3):
            total += (o * 7 + g) % 5
            want[(g, o)] = total
    assert got == want


def test_overlapping_runs_match_all_pairs(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    periods = []
    for run in range(60):
        start = t0 + dt.timedelta(seconds=rnd.randint(0, 5000), microseconds=rnd.randint(0, 999999))
        length = dt.timedelta(seconds=rnd.choice([0, 1, 30, 600, 3000]), microseconds=rnd.randint(0, 10))
        periods.append((run, start, start + length))
    periods.append((100, periods[0][1], periods[0][1]))  # same start instant as run 0
    df = spark.createDataFrame(periods, "run_id long, started_at timestamp, finished_at timestamp")
    p = df.selectExpr("run_id", "started_at", "unix_micros(started_at) AS t0", "unix_micros(finished_at) AS t1")
    longest = max(int((e - s) / dt.timedelta(microseconds=1)) for _, s, e in periods)
    got = {tuple(r) for r in audits.overlapping_runs(p, max(1, longest.bit_length())).collect()}
    want = set()
    for a in periods:
        for b in periods:
            if (a[1], a[0]) < (b[1], b[0]) and b[1] <= a[2]:
                want.add((a[0], b[0]))
    assert got == want


def test_global_running_sum(spark):
    rows = [(o, o % 7) for o in range(1, 200)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r.o: r.s for r in running_sum(df, [], "o", {"s": "v"}).collect()}
    total, want = 0, {}
    for o, v in rows:
        total += v
        want[o] = total
    assert got == want
