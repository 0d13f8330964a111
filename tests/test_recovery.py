"""Recovered sessions equal a plain scan of each user's events in time order."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cohortforge.operators.recovery import GAP_MINUTES, recover_sessions, stretch_ids
from cohortforge.operators.sessions import extract_event_param
from cohortforge.sources.events import scan_events

GAP = GAP_MINUTES * 60_000_000


def _found(events):
    """The id of each event (user, id, time) that has a user but no id."""
    users, out = defaultdict(list), {}
    for user, own, at in events:
        if user is not None:
            users[user].append((at, own))
    for user, rows in users.items():
        rows.sort(key=lambda r: r[0])
        stretches = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > GAP:
                stretches.append([])
            stretches[-1].append(row)
        for stretch in stretches:
            named = [(at, own) for at, own in stretch if own is not None]
            for at, own in stretch:
                if own is None:
                    up_to = [t for t, _ in named if t <= at]
                    time = max(up_to) if up_to else min((t for t, _ in named), default=None)
                    out[user, at] = stretch[0][0] // 1_000_000 if time is None else min(i for t, i in named if t == time)
    return out


def test_ids_equal_a_scan_in_time_order(spark):
    r, minute = random.Random(8), 60_000_000
    events = []
    for user, n, step in (("busy", 3000, 12), ("long", 1500, 2), *((f"u{i}", r.randint(1, 9), 40) for i in range(300))):
        at = r.randrange(10**9)
        for _ in range(n):
            at += r.choice([0, 1, GAP, GAP + 1, r.randrange(step * minute)])
            events.append((user, r.choice([None, None, None, r.randrange(99)]) if user != "long" or r.random() < 0.01 else None, at))
    events += [(None, None, 5), (None, 7, 5)]
    table = spark.createDataFrame(events, "user_pseudo_id string, session_id bigint, event_timestamp bigint").repartition(6)
    got = stretch_ids(table).collect()
    assert len(got) == len({(x.user_pseudo_id, x.event_timestamp) for x in got})
    assert {(x.user_pseudo_id, x.event_timestamp): x.found_id for x in got} == _found(events)


def test_no_moment_reads_the_rest_of_its_stretch(spark):
    """Spark goes through such a window again for each row, and a busy user's stretch may hold most of a chunk."""
    table = spark.createDataFrame([("u", None, at) for at in range(9)], "user_pseudo_id string, session_id bigint, event_timestamp bigint")
    plan = stretch_ids(table)._jdf.queryExecution().optimizedPlan().toString()
    starts = re.findall(r"RowFrame, ([^,]+), unboundedfollowing", plan)
    assert starts and {s.rstrip("$()") for s in starts} == {"unboundedpreceding"}


def test_no_event_is_lost(spark, odd_dir):
    events = scan_events(spark, f"{odd_dir}/ga_events.parquet")
    flat = extract_event_param(events).select("user_pseudo_id", "session_id", "event_timestamp").collect()
    found, sizes, given = _found(flat), Counter(), Counter()
    for user, own, at in flat:
        key = (user, found[user, at] if own is None and user is not None else own)
        sizes[key] += 1
        given[key] += own is None and user is not None
    sessions = recover_sessions(events)
    rows = {(r.user_pseudo_id, r.session_id): r for r in sessions.collect()}
    assert {k: (r.event_count, r.recovered_events) for k, r in rows.items()} == {k: (n, given[k]) for k, n in sizes.items()}
    revenue = events.where(~F.isnan("ecommerce.purchase_revenue")).agg(F.sum("ecommerce.purchase_revenue")).first()[0]
    assert abs(sum(r.revenue or 0 for r in rows.values()) - revenue) < 1e-6
    assert recover_sessions(events.limit(0)).count() == 0
