"""Sessionization across time buckets against a brute-force scan."""

import datetime
import random

from reelkit.operators.activity import user_sessions


def _brute(events, gap):
    out = []
    by_user = {}
    for u, t, p, a in events:
        by_user.setdefault(u, []).append((t, a, p))
    for u, evs in by_user.items():
        evs.sort()
        cur = None
        for t, a, p in evs:
            if cur is None or t - cur["end"] > gap:
                if cur:
                    out.append(cur)
                cur = {"u": u, "start": t, "end": t, "n": 0, "posts": set()}
            cur["end"] = t
            cur["n"] += 1
            cur["posts"].add(p)
        out.append(cur)
    return sorted((s["u"], s["start"], s["end"], s["n"], len(s["posts"])) for s in out)


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    base = datetime.datetime(2026, 3, 1)
    rows, aid = [], 0
    for u in ["heavy", "a", "b"]:
        t = base
        for _ in range(400 if u == "heavy" else 40):
            # Gaps around the 30-minute limit, exact ties included.
            t = t + datetime.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 90, 600]))
            aid += 1
            rows.append((u, t, rnd.randint(1, 9), aid))
    df = spark.createDataFrame(rows, "user_handle string, occurred_at timestamp, post_id long, activity_id long")
    got = sorted(tuple(r) for r in user_sessions(df, 30, bucket_hours=1).collect())
    assert got == _brute(rows, datetime.timedelta(minutes=30))
