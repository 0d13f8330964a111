"""Reference SQL (DuckDB dialect) for jobs whose result SQL states exactly.

Each statement reads views named like the input tables (`ga_events`,
`session_extracts`, `experiment_configs`, `effect_plans`).  They are
written independently of the Spark code, as a second statement of the same
rules, and are compared with it in the tests.  Randomised jobs (arms,
injected effects, metrics over random arms) have no statement here.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Text values that count as missing.
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_INTEGER = r"'[+-]?[0-9]+'"


def _token(c: str) -> str:
    return f"CASE WHEN {c} IN {_MISSING} THEN NULL ELSE {c} END"


def _decimal(c: str) -> str:
    t = _token(c)
    v = f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isinf({v}) THEN NULL ELSE {v} END"


def _count(c: str) -> str:
    return f"CAST(trunc({_decimal(c)}) AS BIGINT)"


def _micros(c: str) -> str:
    t = _token(c)
    return f"CASE WHEN regexp_full_match({t}, {_INTEGER}) THEN TRY_CAST({t} AS BIGINT) END"


def _day(c: str) -> str:
    t = _token(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END"


def _category(c: str, upper: bool = False) -> str:
    filled = f"coalesce({_token(c)}, 'unknown')"
    folded = f"replace(upper({filled}), 'ẞ', 'SS')" if upper else f"lower({filled})"
    return f"regexp_replace({folded}, '^\\s+|\\s+$', '', 'g')"


def _duration(start: str, end: str) -> str:
    return f"greatest(coalesce((CAST({end} AS DOUBLE) - CAST({start} AS DOUBLE)) / 1000000.0, 0.0), 0.0)"


def _engagement(pv: str, ev: str, dur: str) -> str:
    return (
        f"CASE WHEN {pv} >= 0 AND {ev} >= 0 THEN "
        f"0.4 * ln(1 + {pv}) + 0.3 * ln(1 + {ev}) + 0.3 * ln(1 + {dur}) END"
    )


_COUNTS = ("event_count", "pageviews", "transactions", "add_to_cart_events")

# Extract rows typed, measures filled and categoricals normalised.
TYPED_EXTRACTS_SQL = f"""
SELECT
    {_token('user_pseudo_id')} AS user_pseudo_id,
    {_token('session_id')} AS session_id,
    {_day('event_date')} AS event_date,
    {_category('device_type')} AS device_type,
    {_category('country', upper=True)} AS country,
    {_category('traffic_source')} AS traffic_source,
    {_category('traffic_medium')} AS traffic_medium,
    coalesce({_count('event_count')}, 0) AS event_count,
    coalesce({_count('pageviews')}, 0) AS pageviews,
    coalesce({_count('transactions')}, 0) AS transactions,
    coalesce({_decimal('revenue')}, 0.0) AS revenue,
    coalesce({_count('add_to_cart_events')}, 0) AS add_to_cart_events,
    {_micros('session_start')} AS session_start,
    {_micros('session_end')} AS session_end
FROM session_extracts
"""

COERCED_EXTRACTS_SQL = f"""
SELECT
    {_token('user_pseudo_id')} AS user_pseudo_id,
    {_token('session_id')} AS session_id,
    {_day('event_date')} AS event_date,
    {_count('event_count')} AS event_count,
    {_count('pageviews')} AS pageviews,
    {_count('transactions')} AS transactions,
    {_decimal('revenue')} AS revenue,
    {_count('add_to_cart_events')} AS add_to_cart_events,
    {_micros('session_start')} AS session_start,
    {_micros('session_end')} AS session_end
FROM session_extracts
"""

PARSED_DAYS_SQL = f"SELECT event_date AS raw_date, {_day('event_date')} AS event_date FROM session_extracts"

FILLED_MEASURES_SQL = f"""
SELECT
    {_token('user_pseudo_id')} AS user_pseudo_id,
    session_id,
    coalesce({_decimal('revenue')}, 0.0) AS revenue,
    {", ".join(f"coalesce({_count(c)}, 0) AS {c}" for c in _COUNTS)}
FROM session_extracts
"""

NORMALIZED_CATEGORIES_SQL = f"""
SELECT
    {_token('user_pseudo_id')} AS user_pseudo_id,
    session_id,
    {_category('device_type')} AS device_type,
    {_category('country', upper=True)} AS country,
    {_category('traffic_source')} AS traffic_source,
    {_category('traffic_medium')} AS traffic_medium
FROM session_extracts
"""

# The same rows with session ids as they are stored.
_STORED_IDS_SQL = TYPED_EXTRACTS_SQL.replace(f"{_token('session_id')} AS session_id", "session_id")

_TYPED_WITH_FEATURES = f"""
WITH typed AS ({_STORED_IDS_SQL}),
rows AS (SELECT *, {_duration('session_start', 'session_end')} AS session_duration_sec FROM typed)
"""

CONVERSION_FLAGS_SQL = _TYPED_WITH_FEATURES + """
SELECT user_pseudo_id, session_id, transactions, CAST(transactions > 0 AS INTEGER) AS converted FROM rows
"""

SESSION_DURATIONS_SQL = _TYPED_WITH_FEATURES + """
SELECT user_pseudo_id, session_id, session_start, session_end, session_duration_sec FROM rows
"""

BOUNCE_FLAGS_SQL = _TYPED_WITH_FEATURES + """
SELECT user_pseudo_id, session_id, pageviews, session_duration_sec,
       CAST(pageviews <= 1 AND session_duration_sec < 10 AS INTEGER) AS is_bounce_proxy
FROM rows
"""

ENGAGEMENT_SCORES_SQL = _TYPED_WITH_FEATURES + f"""
SELECT user_pseudo_id, session_id, pageviews, event_count, session_duration_sec,
       {_engagement('pageviews', 'event_count', 'session_duration_sec')} AS engagement_score
FROM rows
"""

CONVERTING_SESSIONS_SQL = f"""
SELECT user_pseudo_id, session_id, transactions, revenue FROM ({FILLED_MEASURES_SQL}) WHERE transactions > 0
"""

DEDUPLICATED_SESSIONS_SQL = f"""
WITH typed AS ({TYPED_EXTRACTS_SQL})
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_pseudo_id, session_id
        ORDER BY event_date ASC NULLS LAST, session_start ASC NULLS LAST, device_type ASC NULLS LAST,
                 country ASC NULLS LAST, traffic_source ASC NULLS LAST, traffic_medium ASC NULLS LAST,
                 event_count ASC NULLS LAST, pageviews ASC NULLS LAST, transactions ASC NULLS LAST,
                 revenue ASC NULLS LAST, add_to_cart_events ASC NULLS LAST, session_end ASC NULLS LAST
    ) AS rn
    FROM typed
) WHERE rn = 1
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL OR {c} IN {_MISSING} THEN 1.0 ELSE 0.0 END) AS missing_fraction FROM session_extracts"
    for c in (
        "user_pseudo_id", "session_id", "event_date", "device_type", "country", "traffic_source",
        "traffic_medium", "event_count", "pageviews", "transactions", "revenue", "add_to_cart_events",
        "session_start", "session_end",
    )
)

RECENT_CONVERTING_ENGAGEMENT_SQL = f"""
WITH typed AS ({COERCED_EXTRACTS_SQL}),
scored AS (
    SELECT user_pseudo_id, session_id, event_date, session_start,
           {_engagement('pageviews', 'event_count', _duration('session_start', 'session_end'))} AS engagement_score,
           row_number() OVER (
               PARTITION BY user_pseudo_id
               ORDER BY event_date DESC NULLS LAST, session_start DESC NULLS LAST, session_id DESC NULLS LAST
           ) AS rn
    FROM typed
    WHERE transactions > 0 AND user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id, session_id, event_date, session_start, engagement_score FROM scored WHERE rn <= 20
"""

# Clean sessions of the extracts (the full 23-column table).
CLEAN_SESSIONS_SQL = (_HERE / "clean_sessions.sql").read_text()


def _over_clean(select: str, clean: str = CLEAN_SESSIONS_SQL) -> str:
    return f"WITH clean AS (\n{clean}\n)\n{select}"


# Raw sessions flattened from the nested events.
RAW_SESSIONS_SQL = """
SELECT
    user_pseudo_id,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS session_id,
    event_date,
    device.category AS device_type,
    geo.country AS country,
    traffic_source.source AS traffic_source,
    traffic_source.medium AS traffic_medium,
    count(*) AS event_count,
    CAST(count_if(event_name = 'page_view') AS BIGINT) AS pageviews,
    CAST(count_if(event_name = 'purchase') AS BIGINT) AS transactions,
    sum(CASE WHEN isnan(ecommerce.purchase_revenue) THEN NULL ELSE ecommerce.purchase_revenue END) AS revenue,
    CAST(count_if(event_name = 'add_to_cart') AS BIGINT) AS add_to_cart_events,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end
FROM ga_events
GROUP BY ALL
"""

RAW_SESSIONS_AS_TEXT_SQL = f"""
SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in (
    "user_pseudo_id", "session_id", "event_date", "device_type", "country", "traffic_source", "traffic_medium",
    "event_count", "pageviews", "transactions", "revenue", "add_to_cart_events", "session_start", "session_end"))}
FROM ({RAW_SESSIONS_SQL})
"""

# The clean rules applied to sessions flattened from events, rendered as text.
EVENT_CLEAN_SESSIONS_SQL = CLEAN_SESSIONS_SQL.replace(
    "WITH tokens AS (", f"WITH raw_text AS ({RAW_SESSIONS_AS_TEXT_SQL}),\ntokens AS (", 1
).replace("FROM session_extracts", "FROM raw_text")

EVENT_FIELDS_SQL = """
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       device.category AS device_type, geo.country AS country,
       traffic_source.source AS traffic_source, traffic_source.medium AS traffic_medium,
       CASE WHEN isnan(ecommerce.purchase_revenue) THEN NULL ELSE ecommerce.purchase_revenue END AS revenue
FROM ga_events
"""

SESSION_ID_PARAMS_SQL = """
SELECT event_timestamp, user_pseudo_id, event_name,
       (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS session_id
FROM ga_events
"""

NOVEMBER_EVENTS_SQL = """
SELECT event_date, event_timestamp, event_name, user_pseudo_id
FROM ga_events WHERE event_date BETWEEN '20251101' AND '20251130'
"""

_VALID_EXPERIMENTS = """
valid AS (
    SELECT * FROM experiment_configs
    WHERE treatment_split BETWEEN 0 AND 1 AND NOT coalesce(start_date > end_date, false)
)"""

_IN_WINDOW = """
    (c.start_date IS NULL OR s.event_date >= c.start_date)
    AND (c.end_date IS NULL OR s.event_date <= c.end_date)
    AND (s.event_date IS NOT NULL OR (c.start_date IS NULL AND c.end_date IS NULL))"""

EXPERIMENT_WINDOWS_SQL = _over_clean(f"""
SELECT c.experiment_id, s.user_pseudo_id, s.session_id, s.event_date
FROM clean s JOIN experiment_configs c ON {_IN_WINDOW}
""")

ELIGIBLE_USERS_SQL = _over_clean(f"""
, {_VALID_EXPERIMENTS.strip()}
SELECT c.experiment_id, s.user_pseudo_id, count(*) AS sessions
FROM clean s JOIN valid c ON {_IN_WINDOW}
WHERE s.user_pseudo_id IS NOT NULL
GROUP BY ALL
""").replace(")\n\n, valid AS", "),\nvalid AS")

_CLEAN_COLUMNS = (
    "user_pseudo_id", "session_id", "event_date", "device_type", "country", "traffic_source", "traffic_medium",
    "event_count", "pageviews", "transactions", "revenue", "add_to_cart_events", "session_start", "session_end",
    "converted", "session_duration_sec", "is_bounce_proxy", "engagement_score", "prior_sessions",
    "prior_pageviews", "prior_revenue", "prior_transactions", "prior_avg_engagement",
)
_LOOKUP = "CASE u.column_name " + " ".join(
    f"WHEN '{c}' THEN CAST(s.{c} AS VARCHAR)" for c in _CLEAN_COLUMNS
) + " END"

DOMINANT_STRATA_SQL = _over_clean(f"""
, {_VALID_EXPERIMENTS.strip()},
cols AS (
    SELECT experiment_id, start_date, end_date, unnest(stratify_by) AS column_name
    FROM valid WHERE len(stratify_by) > 0
),
counted AS (
    SELECT u.experiment_id, s.user_pseudo_id, u.column_name, {_LOOKUP} AS value, count(*) AS n
    FROM clean s JOIN cols u ON {_IN_WINDOW.replace('c.', 'u.')}
    WHERE s.user_pseudo_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY experiment_id, user_pseudo_id, column_name
        ORDER BY (value IS NULL), n DESC, value
    ) AS rn
    FROM counted
)
SELECT experiment_id, user_pseudo_id, column_name, coalesce(value, 'unknown') AS value FROM ranked WHERE rn = 1
""").replace(")\n\n, valid AS", "),\nvalid AS")

EXPERIMENT_CHECKS_SQL = """
SELECT experiment_id,
       reason IS NULL AS valid,
       reason
FROM (
    SELECT experiment_id,
           CASE WHEN NOT (treatment_split BETWEEN 0 AND 1) THEN 'split_out_of_range'
                WHEN start_date > end_date THEN 'empty_window' END AS reason
    FROM experiment_configs
)
"""

EFFECT_PLAN_CHECKS_SQL = """
SELECT experiment_id, effect_order, reason IS NULL AS valid, reason
FROM (
    SELECT experiment_id, effect_order,
           CASE WHEN effect_type IS NULL OR effect_type NOT IN ('multiplicative', 'additive') THEN 'unknown_type'
                WHEN (segment_col IS NULL) <> (segment_value IS NULL) THEN 'half_segment'
                WHEN metric = 'converted' AND effect_type = 'additive' THEN 'additive_conversion' END AS reason
    FROM effect_plans
)
"""

EFFECT_GROUND_TRUTH_SQL = f"""
WITH checks AS ({EFFECT_PLAN_CHECKS_SQL}),
keyed AS (
    SELECT p.experiment_id, p.effect_order,
           CASE WHEN p.segment_col IS NOT NULL
                THEN p.metric || '_' || p.segment_col || ' = ' || p.segment_value ELSE p.metric END AS effect_key,
           p.effect_type, p.effect_size,
           CASE WHEN p.segment_col IS NOT NULL THEN p.segment_col || ' = ' || p.segment_value ELSE 'global' END AS segment
    FROM effect_plans p JOIN checks c USING (experiment_id, effect_order)
    WHERE c.valid
)
SELECT experiment_id, effect_key, effect_type, effect_size, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, effect_key ORDER BY effect_order DESC) AS rn FROM keyed
) WHERE rn = 1
"""

STATEMENTS: dict[str, str] = {
    "scan_events_date_range": NOVEMBER_EVENTS_SQL,
    "project_event_fields": EVENT_FIELDS_SQL,
    "extract_event_param": SESSION_ID_PARAMS_SQL,
    "flatten_sessions": RAW_SESSIONS_SQL,
    "ingest_event_sessions": RAW_SESSIONS_SQL,
    "incremental_event_ingest": RAW_SESSIONS_SQL,
    "stream_event_sessions": RAW_SESSIONS_SQL,
    "raw_csv_roundtrip": RAW_SESSIONS_AS_TEXT_SQL,
    "events_to_clean_sessions": EVENT_CLEAN_SESSIONS_SQL,
    "coerce_types": COERCED_EXTRACTS_SQL,
    "parse_event_date": PARSED_DAYS_SQL,
    "fill_missing_measures": FILLED_MEASURES_SQL,
    "normalize_categoricals": NORMALIZED_CATEGORIES_SQL,
    "conversion_flag": CONVERSION_FLAGS_SQL,
    "session_duration": SESSION_DURATIONS_SQL,
    "bounce_flag": BOUNCE_FLAGS_SQL,
    "engagement_score": ENGAGEMENT_SCORES_SQL,
    "converting_sessions": CONVERTING_SESSIONS_SQL,
    "dedup_sessions": DEDUPLICATED_SESSIONS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "recent_engagement_per_user": RECENT_CONVERTING_ENGAGEMENT_SQL,
    "clean_sessions": CLEAN_SESSIONS_SQL,
    "clean_sink_roundtrip": _over_clean(
        "SELECT user_pseudo_id, session_id, event_date, revenue, converted, engagement_score, prior_sessions FROM clean"
    ),
    "prior_sessions": _over_clean("SELECT user_pseudo_id, session_id, prior_sessions FROM clean"),
    "prior_pageviews": _over_clean("SELECT user_pseudo_id, session_id, prior_pageviews FROM clean"),
    "prior_revenue": _over_clean("SELECT user_pseudo_id, session_id, prior_revenue FROM clean"),
    "prior_transactions": _over_clean("SELECT user_pseudo_id, session_id, prior_transactions FROM clean"),
    "prior_avg_engagement": _over_clean("SELECT user_pseudo_id, session_id, prior_avg_engagement FROM clean"),
    "purchaser_sessions": _over_clean(
        "SELECT user_pseudo_id, session_id, revenue, transactions FROM clean WHERE revenue > 0"
    ),
    "session_overview": _over_clean(
        """SELECT count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users,
                  min(event_date) AS first_date, max(event_date) AS last_date,
                  avg(converted) AS conversion_rate, avg(session_duration_sec) AS avg_session_duration,
                  avg(is_bounce_proxy) AS bounce_rate
           FROM clean"""
    ),
    "device_breakdown": _over_clean("SELECT device_type, count(*) AS sessions FROM clean GROUP BY device_type"),
    "purchaser_revenue_stats": _over_clean(
        """SELECT count(*) AS n, avg(revenue) AS mean, stddev_samp(revenue) AS std, min(revenue) AS min,
                  quantile_cont(revenue, 0.25) AS p25, quantile_cont(revenue, 0.5) AS p50,
                  quantile_cont(revenue, 0.75) AS p75, max(revenue) AS max
           FROM clean WHERE revenue > 0"""
    ),
    "first_device_per_user": _over_clean(
        """SELECT user_pseudo_id, device_type FROM (
               SELECT user_pseudo_id, device_type, row_number() OVER (
                   PARTITION BY user_pseudo_id ORDER BY session_start ASC NULLS LAST, session_id ASC NULLS LAST) AS rn
               FROM clean WHERE user_pseudo_id IS NOT NULL
           ) WHERE rn = 1"""
    ),
    "preview_sessions": _over_clean(
        """SELECT user_pseudo_id, session_id, event_date, session_start, pageviews, revenue FROM clean
           ORDER BY user_pseudo_id ASC NULLS LAST, session_start ASC NULLS LAST, session_id ASC NULLS LAST
           LIMIT 10"""
    ),
    "experiment_window": EXPERIMENT_WINDOWS_SQL,
    "eligible_users": ELIGIBLE_USERS_SQL,
    "dominant_stratum": DOMINANT_STRATA_SQL,
    "validate_experiment_configs": EXPERIMENT_CHECKS_SQL,
    "validate_effect_plans": EFFECT_PLAN_CHECKS_SQL,
    "effect_ground_truth": EFFECT_GROUND_TRUTH_SQL,
}
