-- Clean sessions from the text session extracts: typed, filled, normalised,
-- one row per (user, session id) keeping the earliest fragment, with session
-- features and per-user history over all earlier sessions.
WITH tokens AS (
    SELECT
        CASE WHEN user_pseudo_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE user_pseudo_id END AS user_pseudo_id,
        CASE WHEN session_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE session_id END AS session_id,
        CASE WHEN event_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE event_date END AS event_date,
        CASE WHEN device_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE device_type END AS device_type,
        CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE country END AS country,
        CASE WHEN traffic_source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE traffic_source END AS traffic_source,
        CASE WHEN traffic_medium IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE traffic_medium END AS traffic_medium,
        event_count, pageviews, transactions, revenue, add_to_cart_events, session_start, session_end
    FROM session_extracts
),
numbers AS (
    SELECT
        user_pseudo_id, session_id, event_date, device_type, country, traffic_source, traffic_medium,
        CASE WHEN regexp_full_match(event_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(event_count AS DOUBLE) END AS event_count,
        CASE WHEN regexp_full_match(pageviews, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(pageviews AS DOUBLE) END AS pageviews,
        CASE WHEN regexp_full_match(transactions, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(transactions AS DOUBLE) END AS transactions,
        CASE WHEN regexp_full_match(revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(revenue AS DOUBLE) END AS revenue,
        CASE WHEN regexp_full_match(add_to_cart_events, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(add_to_cart_events AS DOUBLE) END AS add_to_cart_events,
        CASE WHEN regexp_full_match(session_start, '[+-]?[0-9]+') THEN TRY_CAST(session_start AS BIGINT) END AS session_start,
        CASE WHEN regexp_full_match(session_end, '[+-]?[0-9]+') THEN TRY_CAST(session_end AS BIGINT) END AS session_end
    FROM tokens
),
typed AS (
    SELECT
        user_pseudo_id,
        session_id,
        CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS event_date,
        regexp_replace(lower(coalesce(device_type, 'unknown')), '^\s+|\s+$', '', 'g') AS device_type,
        regexp_replace(replace(upper(coalesce(country, 'unknown')), 'ẞ', 'SS'), '^\s+|\s+$', '', 'g') AS country,
        regexp_replace(lower(coalesce(traffic_source, 'unknown')), '^\s+|\s+$', '', 'g') AS traffic_source,
        regexp_replace(lower(coalesce(traffic_medium, 'unknown')), '^\s+|\s+$', '', 'g') AS traffic_medium,
        coalesce(CAST(trunc(CASE WHEN isinf(event_count) THEN NULL ELSE event_count END) AS BIGINT), 0) AS event_count,
        coalesce(CAST(trunc(CASE WHEN isinf(pageviews) THEN NULL ELSE pageviews END) AS BIGINT), 0) AS pageviews,
        coalesce(CAST(trunc(CASE WHEN isinf(transactions) THEN NULL ELSE transactions END) AS BIGINT), 0) AS transactions,
        coalesce(CASE WHEN isinf(revenue) THEN NULL ELSE revenue END, 0.0) AS revenue,
        coalesce(CAST(trunc(CASE WHEN isinf(add_to_cart_events) THEN NULL ELSE add_to_cart_events END) AS BIGINT), 0) AS add_to_cart_events,
        session_start,
        session_end
    FROM numbers
),
deduped AS (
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
),
featured AS (
    SELECT *,
        CAST(transactions > 0 AS INTEGER) AS converted,
        greatest(coalesce((CAST(session_end AS DOUBLE) - CAST(session_start AS DOUBLE)) / 1000000.0, 0.0), 0.0) AS session_duration_sec
    FROM deduped
),
scored AS (
    SELECT *,
        CAST(pageviews <= 1 AND session_duration_sec < 10 AS INTEGER) AS is_bounce_proxy,
        CASE WHEN pageviews >= 0 AND event_count >= 0
             THEN 0.4 * ln(1 + pageviews) + 0.3 * ln(1 + event_count) + 0.3 * ln(1 + session_duration_sec) END AS engagement_score
    FROM featured
)
SELECT
    user_pseudo_id, session_id, event_date, device_type, country, traffic_source, traffic_medium,
    event_count, pageviews, transactions, revenue, add_to_cart_events, session_start, session_end,
    converted, session_duration_sec, is_bounce_proxy, engagement_score,
    CASE WHEN user_pseudo_id IS NOT NULL THEN count(*) OVER w END AS prior_sessions,
    CASE WHEN user_pseudo_id IS NOT NULL THEN CAST(coalesce(sum(pageviews) OVER w, 0) AS BIGINT) END AS prior_pageviews,
    CASE WHEN user_pseudo_id IS NOT NULL THEN coalesce(sum(revenue) OVER w, 0.0) END AS prior_revenue,
    CASE WHEN user_pseudo_id IS NOT NULL THEN CAST(coalesce(sum(transactions) OVER w, 0) AS BIGINT) END AS prior_transactions,
    CASE WHEN user_pseudo_id IS NOT NULL THEN coalesce(avg(engagement_score) OVER w, 0.0) ELSE 0.0 END AS prior_avg_engagement
FROM scored
WINDOW w AS (
    PARTITION BY user_pseudo_id
    ORDER BY session_start ASC NULLS LAST, session_id ASC NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
