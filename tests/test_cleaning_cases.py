"""Hand-worked cleaning rows: typing, filling, dedup, features and history."""

import pytest
from pyspark.sql import types as T

from cohortforge.operators.cleaning import clean_sessions, require_columns
from cohortforge.sources.tables import SESSION_COLUMNS

S = 1_000_000


def _text(v):
    return None if v is None else str(v)


def _extract(user, session, day, start, end, pv, events, tx, revenue, device, country):
    row = {c: None for c in SESSION_COLUMNS}
    row.update(
        user_pseudo_id=user, session_id=session, event_date=day,
        session_start=_text(None if start is None else int(start * S)),
        session_end=_text(None if end is None else int(end * S)),
        pageviews=_text(pv), event_count=_text(events), transactions=_text(tx),
        revenue=_text(revenue), device_type=device, country=country,
    )
    return tuple(row[c] for c in SESSION_COLUMNS)


ROWS = [
    _extract("u1", "1", "20240101", 0, 60, 3, 5, 1, 20, " Mobile ", "india"),
    _extract("u1", "1", "20240102", 70, 80, 1, 2, 1, 99, "mobile", "india"),
    _extract("u1", "2", "20240102", 100, 90, 1, 1, None, None, None, None),
    _extract("u1", "3", "junk", 200, 210, "1.9", 2, 0, "abc", "DESKTOP", "India"),
    _extract("u1", "4", "20240101", None, 5, 0, 0, 0, None, "tablet", "India"),
    _extract("u2", "1", "20240103", 0, 9.5, 1, 1, 0, None, "desktop", "Canada"),
]
SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SESSION_COLUMNS])

# (user, session) -> converted, duration, bounce, engagement, prior sessions,
# prior pageviews, prior revenue, prior transactions, prior mean engagement
EXPECTED = {
    ("u1", "1"): (1, 60.0, 0, 2.325308, 0, 0, 0.0, 0, 0.0),
    ("u1", "2"): (0, 0.0, 1, 0.485203, 1, 3, 20.0, 1, 2.325308),
    ("u1", "3"): (0, 10.0, 0, 1.326211, 2, 4, 20.0, 1, 1.405255),
    ("u1", "4"): (0, 0.0, 1, 0.0, 3, 5, 20.0, 1, 1.378907),
    ("u2", "1"): (0, 9.5, 1, 1.190616, 0, 0, 0.0, 0, 0.0),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    return {(r.user_pseudo_id, r.session_id): r for r in clean_sessions(spark.createDataFrame(ROWS, SCHEMA)).collect()}


def test_duplicate_fragment_dropped(cleaned):
    assert set(cleaned) == set(EXPECTED)
    assert cleaned[("u1", "1")].revenue == 20.0


def test_features_and_history(cleaned):
    cols = ("converted", "session_duration_sec", "is_bounce_proxy", "engagement_score", "prior_sessions",
            "prior_pageviews", "prior_revenue", "prior_transactions", "prior_avg_engagement")
    for key, want in EXPECTED.items():
        got = tuple(getattr(cleaned[key], c) for c in cols)
        assert got == pytest.approx(want, abs=1e-6), key


def test_categoricals_dates_and_junk(cleaned):
    r1, r3, r4 = cleaned[("u1", "1")], cleaned[("u1", "2")], cleaned[("u1", "3")]
    assert (r1.device_type, r1.country) == ("mobile", "INDIA")
    assert (r3.device_type, r3.country, r3.traffic_source) == ("unknown", "UNKNOWN", "unknown")
    assert r4.event_date is None and r4.pageviews == 1 and r4.revenue == 0.0
    assert r3.transactions == 0 and r3.add_to_cart_events == 0


def test_missing_column_is_reported_before_work(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).drop("revenue", "country")
    with pytest.raises(ValueError, match="revenue"):
        require_columns(df)
    with pytest.raises(ValueError, match="country"):
        clean_sessions(df)


def test_null_user_gets_no_history(spark):
    rows = ROWS + [_extract(None, "9", "20240101", 0, 1, 1, 1, 0, None, "mobile", "x")]
    out = clean_sessions(spark.createDataFrame(rows, SCHEMA)).where("user_pseudo_id is null").collect()
    assert len(out) == 1
    assert out[0].prior_sessions is None and out[0].prior_revenue is None
    assert out[0].prior_avg_engagement == 0.0


def test_a_final_line_break_is_not_part_of_a_number_or_day(spark):
    from cohortforge.functions.parsing import parse_count, parse_day, parse_decimal, parse_integer

    row = spark.createDataFrame([("12\n", "20251101\n")], "n string, d string")
    assert tuple(row.select(parse_count("n"), parse_decimal("n"), parse_integer("n"), parse_day("d")).first()) == (None,) * 4
