"""Each job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from cohortforge import queries
from cohortforge.operators.reference_sql import STATEMENTS
from compare import compare

# Jobs over the extracts only, cheap enough to also run on the odd tables.
EXTRACT_JOBS = [
    "coerce_types", "parse_event_date", "fill_missing_measures", "normalize_categoricals", "conversion_flag",
    "session_duration", "bounce_flag", "engagement_score", "converting_sessions", "dedup_sessions",
    "null_profile", "recent_engagement_per_user", "clean_sessions", "dominant_stratum", "flatten_sessions",
    "extract_event_param", "purchaser_revenue_stats",
]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, name):
    result = getattr(queries, name)(spark, sf001)
    assert compare(result, STATEMENTS[name], sf001) == ""


@pytest.mark.parametrize("name", EXTRACT_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    result = getattr(queries, name)(spark, odd_dir)
    assert compare(result, STATEMENTS[name], odd_dir) == ""
