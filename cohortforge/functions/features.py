"""Per-session derived measures, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names that get their own per-session count.
PAGE_VIEW_EVENT = "page_view"
PURCHASE_EVENT = "purchase"
ADD_TO_CART_EVENT = "add_to_cart"

# A bounce-like session has at most this many page views and lasts
# strictly less than this many seconds.
BOUNCE_MAX_PAGEVIEWS = 1
BOUNCE_MAX_SECONDS = 10.0

# Engagement score weights for ln(1 + x) of page views, event count and
# duration in seconds.
ENGAGEMENT_WEIGHTS = (0.4, 0.3, 0.3)

MICROS_PER_SECOND = 1_000_000.0


def conversion_flag(transactions: Column) -> Column:
    """1 when the session has any transaction, else 0 (null counts as none)."""
    return F.coalesce((transactions > 0).cast("int"), F.lit(0))


def session_duration(start_us: Column, end_us: Column) -> Column:
    """Seconds from first to last event; 0 when negative or unknown.

    The difference is taken in double arithmetic so extreme integers cannot
    overflow; `greatest` skips a null difference and yields 0.
    """
    seconds = (end_us.cast("double") - start_us.cast("double")) / F.lit(MICROS_PER_SECOND)
    return F.greatest(seconds, F.lit(0.0))


def bounce_flag(pageviews: Column, duration_sec: Column) -> Column:
    return ((pageviews <= BOUNCE_MAX_PAGEVIEWS) & (duration_sec < BOUNCE_MAX_SECONDS)).cast("int")


def engagement_score(pageviews: Column, event_count: Column, duration_sec: Column) -> Column:
    """Weighted sum of log1p terms; null when a count is negative or missing."""
    w_pv, w_ev, w_dur = ENGAGEMENT_WEIGHTS
    score = (
        F.log1p(pageviews.cast("double")) * w_pv
        + F.log1p(event_count.cast("double")) * w_ev
        + F.log1p(duration_sec) * w_dur
    )
    return F.when((pageviews >= 0) & (event_count >= 0), score)
