"""Streaming jobs on small made-up vote files: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from textlab.streaming import votes as SV

T0 = dt.datetime(2025, 1, 1)


def make_votes(spark, n, offset=0):
    # Made-up vote events: a few voters per petition, a repeated delivery and a late event.
    rows = []
    for i in range(n):
        vid = offset + i
        t = T0 + dt.timedelta(minutes=7 * vid)
        rows.append((vid, 1 + vid % 3, f"v{vid % 11}", "web", t, t + dt.timedelta(seconds=5)))
    rows.append(rows[0])
    late_t = T0 + dt.timedelta(minutes=7 * offset - 300)
    rows.append((offset + n + 1000, 1, "late-voter", "app", late_t, T0 + dt.timedelta(minutes=7 * (offset + n))))
    return spark.createDataFrame(rows, SV.VOTE_SCHEMA)


def test_hourly_windows_bounds(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/landing"
    make_votes(spark, 60).coalesce(1).write.parquet(f"{src}/a")
    make_votes(spark, 60, offset=60).coalesce(1).write.parquet(f"{src}/b")
    beat = spark.createDataFrame([(10_000, None, None, None, T0 + dt.timedelta(days=3),
                                   T0 + dt.timedelta(days=3))], SV.VOTE_SCHEMA)
    beat.write.parquet(f"{src}/z")
    out = SV.hourly_windows(spark, f"{src}/*/*.parquet", f"{run}/out", f"{run}/ckpt", "2 hours", 1)
    got = {(r.article_id, r.window_start): r.votes for r in out.filter("article_id is not null").collect()}
    events = {r.vote_id: r for r in make_votes(spark, 60).unionByName(make_votes(spark, 60, offset=60)).collect()}
    lower, upper = window_bounds(list(events.values()))
    assert set(got) <= set(upper)
    for key, n in upper.items():
        if lower.get(key, 0) > 0:
            assert lower[key] <= got[key] <= n, key
        elif key in got:
            assert got[key] <= n


def window_bounds(events):
    """Per (petition, hour): events of lateness <= 2 hours, and all events."""
    ordered = sorted(events, key=lambda r: r.received_at)
    lower, upper, best = {}, {}, None
    i = 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j].received_at == ordered[i].received_at:
            j += 1
        for r in ordered[i:j]:
            key = (r.article_id, r.voted_at.replace(minute=0, second=0, microsecond=0))
            upper[key] = upper.get(key, 0) + 1
            late = (best - r.voted_at) if best is not None and best > r.voted_at else dt.timedelta(0)
            if late <= dt.timedelta(hours=2):
                lower[key] = lower.get(key, 0) + 1
        for r in ordered[i:j]:
            best = r.voted_at if best is None or r.voted_at > best else best
        i = j
    return lower, upper


def test_dedup_state_is_released(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in range(3):
        make_votes(spark, 100, offset=100 * part).write.parquet(f"{run}/landing/{part}")
        out = SV.store_votes_once(spark, f"{run}/landing/*/*.parquet", f"{run}/out", f"{run}/ckpt")
    assert out.count() == out.select("vote_id").distinct().count() == 303
    # 100 votes arrive in about 12 hours; only the last hour's are remembered.
    assert spark.read.format("statestore").load(f"{run}/ckpt").count() < 20
