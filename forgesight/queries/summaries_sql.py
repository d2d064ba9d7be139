"""DuckDB SQL for the summary and score tables, using exact decimal arithmetic."""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-02-01 00:00:00'"


def round_quotient(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Build SQL for the decimal quotient of two integers, rounding half away from zero."""
    scaled = f"abs({numerator})::HUGEINT * {10**decimals}"
    divisor = f"nullif({denominator}, 0)"
    rounded = (
        f"({scaled} // {divisor} + (2 * ({scaled} % {divisor}) >= {divisor})::INT)"
    )
    return f"((sign({numerator}) * {rounded})::DECIMAL(18, 0) * {10**-decimals:.{decimals}f})"


def seconds_until(end_col: str) -> str:
    """Build SQL for the number of whole seconds from `created_at` to `end_col`."""
    return f"(floor(epoch({end_col}))::BIGINT - floor(epoch(created_at))::BIGINT)"


def health_score_sql(stars: str, merge_rate: str, avg_days: str) -> str:
    """Build SQL for the health score. Expects `merge_rate` and `avg_days` to two decimal places."""
    resolution_score = f"CASE WHEN {avg_days} IS NULL THEN 10 ELSE greatest(30 - {avg_days}::DECIMAL(18, 2), 0) END"
    merge_score = f"coalesce({merge_rate}::DECIMAL(18, 2), 50) * 0.5"
    return f"round(coalesce({stars}, 0) * 0.01 + {merge_score} + {resolution_score}, 2)::DOUBLE"


SECONDS_TO_CLOSE = seconds_until("closed_at")

LANGUAGE_STATS = """
SELECT language, count(*) AS repo_count FROM repositories WHERE language IS NOT NULL GROUP BY ALL
"""

CONTRIBUTOR_RANKINGS = """
SELECT username, sum(contributions)::BIGINT AS total_contributions FROM contributors GROUP BY ALL
"""

REPO_ACTIVITY = "SELECT repo_id, count(*) AS commit_count FROM commits GROUP BY ALL"

AUTHOR_COMMIT_COUNTS = (
    "SELECT author, count(*) AS commit_count FROM commits GROUP BY ALL"
)

ISSUE_RESOLUTION_DAYS = f"""
SELECT id, repo_id, {SECONDS_TO_CLOSE} / 86400 AS resolution_days
FROM issues WHERE closed_at IS NOT NULL
"""

ISSUE_RESOLUTION_STATS = f"""
SELECT repo_id,
    {round_quotient("sum(span)", "count(span) * 86400")}::DOUBLE AS avg_resolution_days,
    {round_quotient("min(span)", "86400")}::DOUBLE AS fastest_resolution_days,
    {round_quotient("max(span)", "86400")}::DOUBLE AS slowest_resolution_days
FROM (SELECT repo_id, {SECONDS_TO_CLOSE} AS span FROM issues WHERE closed_at IS NOT NULL)
GROUP BY repo_id
"""

PR_SUCCESS_RATES = f"""
SELECT repo_id, count(*) AS total_prs, count(merged_at) AS merged_prs,
    {round_quotient("100 * count(merged_at)", "count(*)")}::DOUBLE AS success_rate
FROM pull_requests GROUP BY repo_id
"""

CONTRIBUTOR_SCORES = f"""
SELECT *, (total_contributions + commit_count) / 2 AS score FROM (
    SELECT *, (SELECT count(*) FROM commits WHERE author = username) AS commit_count
    FROM ({CONTRIBUTOR_RANKINGS})
)
"""

REPO_HEALTH_SCORES = f"""
SELECT r.id AS repo_id, name,
    {health_score_sql("stars", "success_rate", "avg_resolution_days")} AS health_score
FROM repositories r
LEFT JOIN ({PR_SUCCESS_RATES}) p ON p.repo_id = r.id
LEFT JOIN ({ISSUE_RESOLUTION_STATS}) i ON i.repo_id = r.id
"""

HEALTH_BANDS = f"""
SELECT *,
    least(greatest(health_score, 0), 100) AS gauge_pct,
    floor(health_score + 0.5)::BIGINT AS display_score,
    CASE WHEN health_score >= 70 THEN 'Healthy' WHEN health_score >= 40 THEN 'Fair'
        ELSE 'Needs Attention' END AS band
FROM ({REPO_HEALTH_SCORES})
"""

SUMMARY_LISTING = f"""
SELECT table_name, row_key, value::DOUBLE AS value, {AS_OF} AS computed_at FROM (
    SELECT 'language_stats', language, repo_count FROM ({LANGUAGE_STATS})
    UNION ALL
    SELECT 'contributor_rankings', username, total_contributions FROM ({CONTRIBUTOR_RANKINGS})
    UNION ALL
    SELECT 'repo_activity', repo_id::VARCHAR, commit_count FROM ({REPO_ACTIVITY})
    UNION ALL
    SELECT 'issue_resolution_stats', repo_id::VARCHAR, avg_resolution_days
    FROM ({ISSUE_RESOLUTION_STATS})
    UNION ALL
    SELECT 'pr_success_rates', repo_id::VARCHAR, success_rate FROM ({PR_SUCCESS_RATES})
    UNION ALL
    SELECT 'contributor_scores', username, score FROM ({CONTRIBUTOR_SCORES})
    UNION ALL
    SELECT 'repo_health_scores', repo_id::VARCHAR, health_score FROM ({REPO_HEALTH_SCORES})
) AS listed(table_name, row_key, value)
"""
