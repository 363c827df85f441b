"""Neighbours and running totals when one group spans many partitions."""

from __future__ import annotations

from kiltie.plans.sequences import neighbours, running_totals


def _rows(spark):
    # One hot group holding most rows, a few small ones, gaps in the order key and NULL values.
    data = [(1, s * 3, f"u{s % 5}", None if s % 7 == 0 else s % 4) for s in range(3000)]
    data += [(g, s, f"v{s}", s) for g in (0, 2, 3) for s in range(5)]
    return spark.createDataFrame(data, "g long, s long, u string, x int"), data


def test_neighbours_match_a_sorted_scan(spark):
    df, data = _rows(spark)
    got = {(r.g, r.s): (r.prev_u, r.next_u, r.prev_x, r.next_x)
           for r in neighbours(df.repartition(11), "g", ["s"], ["u", "x"], partitions=9).collect()}
    rows = sorted(data)
    want = {}
    for i, (g, s, u, x) in enumerate(rows):
        prev = rows[i - 1] if i > 0 and rows[i - 1][0] == g else None
        nxt = rows[i + 1] if i + 1 < len(rows) and rows[i + 1][0] == g else None
        want[(g, s)] = (prev and prev[2], nxt and nxt[2], prev[3] if prev else None,
                        nxt[3] if nxt else None)
    assert got == want


def test_running_totals_match_a_sorted_scan(spark):
    df, data = _rows(spark)
    out = running_totals(df.repartition(5), "g", ["s"], ["x"], partitions=9)
    got = {(r.g, r.s): (r.rank, r.before_x) for r in out.collect()}
    want, seen = {}, {}
    for g, s, _, x in sorted(data):
        n, total = seen.get(g, (0, 0))
        want[(g, s)] = (n + 1, total)
        seen[g] = (n + 1, total + (x or 0))
    assert got == want
