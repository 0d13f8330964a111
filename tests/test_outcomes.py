"""Jobs on the arms that users were shown, against plain Python over small made-up tables."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import mean, stdev, variance

import pytest

from cohortforge.operators import outcomes as out
from cohortforge.operators.slices import join_in_slices

DAY0 = dt.date(2025, 11, 1)
SESSION = (
    "experiment_id string, user_pseudo_id string, event_date date, session_end bigint, converted int, revenue double, pageviews bigint, "
    "add_to_cart_events bigint, session_duration_sec double, engagement_score double, is_bounce_proxy int, "
    "device_type string, country string, traffic_source string, traffic_medium string"
)
FIELDS = [f.split()[0] for f in SESSION.split(", ")]


def _sessions(seed=1, users=90, experiments=("a", "b")):
    """Sessions of each experiment's window; user u0 has a third of them, and some have no user."""
    r, rows = random.Random(seed), []
    for _ in range(600):
        user = r.choice(["u0", None, f"u{r.randrange(users)}", f"u{r.randrange(users)}"])
        day = r.randrange(20)
        own = [user, DAY0 + dt.timedelta(day), r.choice([None, day * 10 + r.randrange(10)]), int(r.random() < 0.3), float(r.choice([0, 0, r.randrange(90)]))]
        own += [r.randrange(9), r.randrange(3), float(r.randrange(99)), r.random(), r.randrange(2), r.choice("xy"), r.choice("pqr"), "s", "m"]
        rows += [(e, *own) for e in experiments if e == "a" or day >= 8]
    return rows


@pytest.fixture(scope="module")
def rows():
    return _sessions()


@pytest.fixture(scope="module")
def arms():
    r = random.Random(2)
    return {(e, f"u{i}"): (r.choice(["control", "treatment"]), r.choice([None, r.randrange(200)])) for e in "ab" for i in range(80)}


@pytest.fixture(scope="module")
def tables(spark, rows, arms):
    shown = [(*k, *v) for k, v in arms.items()]
    schema = "experiment_id string, user_pseudo_id string, variant string, first_exposed_at bigint"
    return spark.createDataFrame(rows, SESSION).repartition(5), spark.createDataFrame(shown, schema)


def _by_arm(values: dict) -> tuple[list, list]:
    """Values by (arm, user), as lists of the two arms."""
    return tuple([v for (arm, _), v in values.items() if arm == side] for side in ("control", "treatment"))


def _error(*arms: list) -> float | None:
    return None if any(len(a) < 2 for a in arms) else math.sqrt(sum(variance(a) / len(a) for a in arms))


def test_a_busy_users_join_is_cut_and_stays_whole(spark):
    left = spark.range(500).selectExpr("id", "if(id % 3 = 0, null, if(id % 3 = 1, 'busy', cast(id as string))) AS user_pseudo_id")
    right = spark.createDataFrame([("busy", 1), ("busy", 2), ("5", 3), (None, 4)], "user_pseudo_id string, x int")
    got = join_in_slices(left, right, rows_in_slice=20).collect()
    assert sorted((r.id, r.x) for r in got) == sorted([(i, x) for i in range(1, 500, 3) for x in (1, 2)] + [(5, 3)])


def test_only_sessions_since_the_exposure_count(tables, rows, arms):
    got = {(r.experiment_id, r.metric_name): r for r in out.lifts_since_exposure(*tables).collect()}
    for e in "ab":
        since, earlier = {"control": [], "treatment": []}, 0
        for row in (dict(zip(FIELDS, r)) for r in rows if r[0] == e):
            variant, seen = arms.get((e, row["user_pseudo_id"]), (None, None))
            if seen is not None:
                if row["session_end"] is not None and row["session_end"] >= seen:
                    since[variant].append(row)
                else:
                    earlier += 1
        for metric, column in (
            ("conversion_rate", "converted"), ("revenue_per_session", "revenue"), ("add_to_cart_rate", "add_to_cart_events"),
            ("avg_pageviews", "pageviews"), ("avg_session_duration", "session_duration_sec"), ("avg_engagement_score", "engagement_score"),
            ("bounce_rate", "is_bounce_proxy"), ("session_depth", "pageviews"),
        ):
            c, t = (mean(x[column] for x in since[a]) for a in ("control", "treatment"))
            r = got.pop((e, metric))
            assert (r.control_mean, r.treatment_mean, r.relative_lift) == pytest.approx((c, t, (t - c) / c))
            assert (r.control_n, r.treatment_n, r.earlier_sessions) == (len(since["control"]), len(since["treatment"]), earlier)
        buyers = [stdev(x["revenue"] for x in since[a] if x["revenue"] > 0) for a in ("control", "treatment")]
        assert got.pop((e, "revenue_volatility")).absolute_lift == pytest.approx(buyers[1] - buyers[0])
    assert not got


def test_daily_bounds(tables, rows, arms):
    got = {(r.experiment_id, r.event_date, r.metric_name): r for r in out.confidence_sequences(*tables).collect()}
    stopped = set()
    for e, day, metric in sorted(got):
        values = defaultdict(float)
        for row in (dict(zip(FIELDS, r)) for r in rows if r[0] == e):
            if row["event_date"] <= day and (own := arms.get((e, row["user_pseudo_id"]))):
                key = own[0], row["user_pseudo_id"]
                values[key] = max(values[key], row[metric]) if metric == "converted" else values[key] + row[metric]
        c, t = _by_arm(values)
        r, error = got[e, day, metric], _error(c, t)
        assert (r.control_n, r.treatment_n) == (len(c), len(t))
        assert r.control_mean == (pytest.approx(mean(c)) if c else None)
        if error is None:
            assert r.lower is r.upper is None
        else:
            g = 1 + (len(c) + len(t)) / 1000
            reach = error * math.sqrt(g / (g - 1) * math.log(g / 0.0025))
            lift = mean(t) - mean(c)
            assert (r.absolute_lift, r.lower, r.upper) == pytest.approx((lift, lift - reach, lift + reach))
            if abs(lift) > reach:
                stopped.add((e, metric))
        assert r.stop == ((e, metric) in stopped)
    assert {k[:2] for k in got} == {(r[0], r[2]) for r in rows if (r[0], r[1]) in arms}


def test_experiments_without_an_effect_are_rarely_stopped(spark):
    users = spark.range(200 * 400).selectExpr("concat('e', id % 200) AS experiment_id", "concat('u', id) AS user_pseudo_id", "id")
    arms = users.selectExpr("experiment_id", "user_pseudo_id", "if(xxhash64(id, 'arm') % 2 = 0, 'control', 'treatment') AS variant")
    sessions = users.selectExpr(
        "experiment_id", "user_pseudo_id", "explode(sequence(0, 2)) AS k", "id",
    ).selectExpr(
        "experiment_id", "user_pseudo_id", "date_add(date'2025-11-01', cast(pmod(xxhash64(id, k), 30) AS int)) AS event_date",
        "if(pmod(xxhash64(id, k, 'c'), 5) = 0, 1, 0) AS converted", "pmod(xxhash64(id, k, 'r'), 50) * 1D AS revenue",
    )
    ever = out.confidence_sequences(sessions, arms).groupBy("metric_name", "experiment_id").agg({"stop": "max"}).collect()
    for metric in ("converted", "revenue"):
        stops = [r[2] for r in ever if r.metric_name == metric]
        assert len(stops) == 200 and sum(stops) <= 10


def test_steps_count_only_in_order(spark):
    r, steps = random.Random(3), ("view", "cart", "buy")
    events = [(f"u{r.randrange(30)}", r.choice(["1", "2"]), r.choice([*steps, "scroll", "View"]), r.randrange(12)) for _ in range(600)]
    events += events[:50] + [(None, "1", "view", 1), ("u1", None, "view", 1)]
    table = spark.createDataFrame(events, "user_pseudo_id string, session_id string, event_name string, event_timestamp bigint").repartition(4)
    expected = {}
    for key in {e[:2] for e in events if None not in e}:
        at, reached = -1, 0
        for name in steps:
            later = [e[3] for e in events if e[:2] == key and e[2] == name and e[3] > at]
            if not later:
                break
            at, reached = min(later), reached + 1
        if reached:
            expected[key] = reached
    found = out.steps_reached(table, steps)
    assert {(r.user_pseudo_id, r.session_id): r.steps for r in found.collect()} == expected
    sessions = [("e", "control", f"u{i}", s) for i in range(20) for s in "12"] + [("e", "treatment", f"u{i}", "1") for i in range(20, 40)]
    funnel = out.funnel_by_arm(spark.createDataFrame(sessions, "experiment_id string, variant string, user_pseudo_id string, session_id string"), found, steps)
    for row in funnel.collect():
        c, t = (sum(expected.get(s[2:], 0) >= row.step for s in sessions if s[1] == arm) for arm in ("control", "treatment"))
        assert (row.event_name, row.control_sessions, row.treatment_sessions, row.sessions) == (steps[row.step - 1], c, t, c + t)
        assert row.absolute_lift == pytest.approx(t / 20 - c / 40)


def test_segments_and_their_adjusted_chances(tables, rows, arms):
    got = out.segment_effects(*tables, least_users=5).collect()
    values = defaultdict(lambda: defaultdict(float))
    for row in (dict(zip(FIELDS, r)) for r in rows):
        if own := arms.get((row["experiment_id"], row["user_pseudo_id"])):
            for c in out.SEGMENTS:
                for m in ("converted", "revenue", "pageviews"):
                    users, key = values[row["experiment_id"], c, row[c], m], (own[0], row["user_pseudo_id"])
                    users[key] = max(users[key], row[m]) if m == "converted" else users[key] + row[m]
    assert len(got) == len(values)
    chances = defaultdict(list)
    for r in got:
        c, t = _by_arm(values[r.experiment_id, r.segment_col, r.segment_value, r.metric_name])
        error = _error(c, t)
        assert (r.control_n, r.treatment_n, r.absolute_lift) == (len(c), len(t), pytest.approx(mean(t) - mean(c)))
        assert r.p_value == (pytest.approx(math.erfc(abs(mean(t) - mean(c)) / error / math.sqrt(2))) if error and min(len(c), len(t)) >= 5 else None)
        if r.p_value is not None:
            chances[r.experiment_id].append(r.p_value)
    for r in got:
        ps = chances[r.experiment_id]
        adjusted = None if r.p_value is None else min(1, min(len(ps) * p / sum(q <= p for q in ps) for p in ps if p >= r.p_value))
        assert (r.adjusted_p_value, r.real) == (adjusted and pytest.approx(adjusted), adjusted is not None and adjusted <= 0.05)


def test_tasks_that_split_users_by_segment_grow_in_number(tables, monkeypatch):
    monkeypatch.setattr(out, "ROWS_IN_TASK", 10)
    windowed, arms = tables
    rows = windowed.join(arms, ["experiment_id", "user_pseudo_id"]).select("experiment_id", "user_pseudo_id", *out.SEGMENTS).distinct().count()
    assert rows > 50 and out.user_segments(windowed, arms).rdd.getNumPartitions() == rows // 10 + 1


def test_interactions_of_two_experiments(tables, rows, arms):
    got = {r.metric_name: r for r in out.experiment_interactions(*tables).collect()}
    shared = [dict(zip(FIELDS, r)) for r in rows if r[0] == "b"]  # b's window lies within a's
    for metric, r in got.items():
        groups, users = defaultdict(lambda: defaultdict(float)), set()
        for row in shared:
            user = row["user_pseudo_id"]
            if ("a", user) in arms and ("b", user) in arms:
                group = groups[arms["a", user][0], arms["b", user][0]]
                group[user] = max(group[user], row[metric]) if metric == "converted" else group[user] + row[metric]
                users.add(user)
        means = {k: mean(v.values()) for k, v in groups.items()}
        lifts = [means["treatment", b] - means["control", b] for b in ("control", "treatment")]
        error = _error(*[list(v.values()) for v in groups.values()])
        assert (r.experiment_a, r.experiment_b, r.users) == ("a", "b", len(users))
        assert (r.lift_in_control, r.lift_in_treatment, r.interaction, r.standard_error) == pytest.approx((*lifts, lifts[1] - lifts[0], error))
        assert r.p_value == pytest.approx(math.erfc(abs(lifts[1] - lifts[0]) / error / math.sqrt(2)))
    assert set(got) == {"converted", "revenue"}


def test_weekly_return_rates(spark):
    r, week = random.Random(5), out.WEEK_MICROS
    arms = [("e", f"u{i}", r.choice(["control", "treatment"]), r.choice([None, r.randrange(5) * week, r.randrange(5 * week)])) for i in range(60)]
    starts = [(r.choice([None, "u0", f"u{r.randrange(60)}"]), r.choice([None, r.randrange(9) * week, r.randrange(9 * week)])) for _ in range(400)]
    sessions = spark.createDataFrame(starts, "user_pseudo_id string, session_start bigint")
    shown = spark.createDataFrame(arms, "experiment_id string, user_pseudo_id string, variant string, first_exposed_at bigint")
    last, expected = max(s for _, s in starts if s is not None), {}
    for w in range(1, 12):
        seen = {a: [u for _, u, v, t in arms if v == a and t is not None and t + (w + 1) * week <= last] for a in ("control", "treatment")}
        first = {u: t for _, u, _, t in arms if t is not None}
        back = {a: sum(any(s is not None and first[u] + w * week <= s < first[u] + (w + 1) * week for v, s in starts if v == u) for u in us) for a, us in seen.items()}
        if any(back.values()):
            expected[w] = tuple(map(len, seen.values())) + tuple(back[a] / len(seen[a]) if seen[a] else None for a in seen)
    got = {r.week: (r.control_n, r.treatment_n, r.control_rate, r.treatment_rate) for r in out.retention_by_arm(sessions, shown).collect()}
    assert got == {w: pytest.approx(v) for w, v in expected.items()}


def test_nothing_logged_gives_no_rows(tables):
    sessions, arms = tables[0], tables[1].limit(0)
    for job in (out.lifts_since_exposure, out.confidence_sequences, out.segment_effects, out.experiment_interactions):
        assert job(sessions, arms).count() == 0
    assert out.retention_by_arm(sessions.selectExpr("user_pseudo_id", "session_end AS session_start"), arms).count() == 0
