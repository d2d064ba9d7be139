"""The dashboard's cards, leaderboards, charts and forecasts in DuckDB's SQL."""

from __future__ import annotations

from forgesight.queries.summaries_sql import (
    AS_OF,
    CONTRIBUTOR_RANKINGS,
    CONTRIBUTOR_SCORES,
    HEALTH_BANDS,
    LANGUAGE_STATS,
    REPO_HEALTH_SCORES,
)


def first_rows(rows: str, order: str, k: int, column: str = "rank") -> str:
    """The first `k` rows, numbered from 1."""
    numbered = f"SELECT (row_number() OVER (ORDER BY {order}))::INT AS {column}, * FROM ({rows})"
    return f"SELECT * FROM ({numbered}) WHERE {column} <= {k}"


def short_form(count: str) -> str:
    """An integer as 999, 1.0K or 1.2M. `printf` rounds halves to even, so .25 is pushed up."""
    forms = " ".join(
        f"WHEN {count} >= {unit} THEN printf('%.1f{suffix}', "
        f"{count} / {unit} + if({count} % {unit} = {unit // 4}, 0.01, 0))"
        for unit, suffix in ((1_000_000, "M"), (1_000, "K"))
    )
    return f"CASE {forms} ELSE coalesce({count}::VARCHAR, '\N{EM DASH}') END"


def line_forecast(series: str) -> str:
    """Four steps of the line through the last 12 rows per `key` of (key, period, commit_count)."""
    return f"""
    SELECT key, step::INT AS step, points::INT AS points,
        round(if(points = 1, mean, greatest(intercept + slope * (points + step), 0)), 6) AS value
    FROM (
        SELECT key, count(*) AS points, avg(commit_count) AS mean,
            regr_slope(commit_count, x) AS slope, regr_intercept(commit_count, x) AS intercept
        FROM (
            SELECT *, row_number() OVER (PARTITION BY key ORDER BY period) AS x
            FROM (
                SELECT * FROM ({series})
                QUALIFY row_number() OVER (PARTITION BY key ORDER BY period DESC) <= 12
            )
        )
        GROUP BY key
    ), range(1, 5) AS steps(step)
    """


COUNTED_REPOSITORIES = """
SELECT *, (SELECT count(*) FROM commits WHERE repo_id = r.id) AS commit_count FROM repositories r
"""

OVERVIEW_COUNTS = f"""
SELECT metric, row_count, {short_form("row_count")} AS display FROM (
    SELECT 'repositories', count(*) FROM repositories
    UNION ALL SELECT 'contributors', count(*) FROM contributors
    UNION ALL SELECT 'commits', count(*) FROM commits
    UNION ALL SELECT 'issues', count(*) FROM issues
) AS counted(metric, row_count)
"""

OVERVIEW_SPARKLINES = f"""
WITH dated AS (
    SELECT metric, moment::DATE AS period FROM (
        SELECT 'repositories', created_at FROM repositories
        UNION ALL SELECT 'contributors', collected_at FROM contributors
        UNION ALL SELECT 'commits', commit_date FROM commits
        UNION ALL SELECT 'issues', created_at FROM issues
    ) AS moments(metric, moment)
    WHERE moment < {AS_OF}
), calendar AS (
    SELECT metric, latest - back::INT AS period
    FROM (SELECT metric, max(period) AS latest FROM dated GROUP BY ALL), range(7) AS days(back)
)
SELECT metric, period, count(dated.period) AS n
FROM calendar LEFT JOIN dated USING (metric, period) GROUP BY ALL
"""

COMPACT_NUMBERS = f"""
SELECT id AS repo_id, {short_form("stars")} AS stars_text, {short_form("forks")} AS forks_text,
    {short_form("commit_count")} AS commits_text
FROM ({COUNTED_REPOSITORIES})
"""

LANGUAGES_RANKED = f"""
SELECT (row_number() OVER (ORDER BY repo_count DESC, language))::INT AS rank, *
FROM ({LANGUAGE_STATS})
"""

LANGUAGE_SHARE = f"""
SELECT *, 100 * repo_count / sum(repo_count) OVER () AS share_pct FROM ({LANGUAGES_RANKED})
"""

PROJECTED_LANGUAGES = f"""
SELECT rank AS place, language, repo_count, 4 * (count(*) OVER () - rank + 1) AS growth,
    round(repo_count * (100 + growth) * 0.01)::BIGINT AS projected
FROM ({LANGUAGES_RANKED})
"""

LANGUAGE_GROWTH_PROJECTION = f"""
SELECT rank, language, repo_count, projected, growth::DOUBLE AS growth_pct
FROM ({first_rows(PROJECTED_LANGUAGES, "projected - repo_count DESC, place", 5)})
"""

LANGUAGE_SHARE_TREND = f"""
WITH active AS (
    SELECT DISTINCT date_trunc('week', commit_date)::DATE AS week, language, r.id
    FROM commits JOIN repositories r ON r.id = repo_id WHERE commit_date < {AS_OF}
), grid AS (
    SELECT (SELECT max(week) FROM active) - 7 * back::INT AS week, language
    FROM ({LANGUAGES_RANKED}), range(6) AS weeks(back) WHERE rank <= 4
)
SELECT grid.week, grid.language,
    count(*) FILTER (active.language = grid.language) AS active_repos,
    100 * active_repos / nullif(count(active.language), 0) AS share_pct
FROM grid LEFT JOIN active ON active.week = grid.week
WHERE grid.week IS NOT NULL GROUP BY grid.week, grid.language
"""

TOP_CONTRIBUTORS = first_rows(
    CONTRIBUTOR_SCORES, "score DESC NULLS FIRST, username", 10
)

CONTRIBUTOR_LEADERBOARD = f"""
SELECT * EXCLUDE (bar), if(bar > 100, 100, bar) AS pct_of_max,
    ['gold', 'silver', 'bronze'][rank] AS medal
FROM (SELECT *, 100 * score / nullif(max(score) OVER (), 0) AS bar FROM ({TOP_CONTRIBUTORS}))
"""

TOP_CONTRIBUTORS_BY_CONTRIBUTIONS = first_rows(
    f"SELECT username, total_contributions AS score FROM ({CONTRIBUTOR_RANKINGS})",
    "score DESC NULLS FIRST, username",
    10,
)

TOP_HEALTH = first_rows(HEALTH_BANDS, "health_score DESC, repo_id", 20)

TOP_REPOSITORIES = f"""
SELECT rank, id, full_name AS name, language, stars, forks, commit_count, health_score
FROM ({first_rows(COUNTED_REPOSITORIES, "stars DESC NULLS FIRST, id", 20)})
JOIN ({REPO_HEALTH_SCORES}) ON repo_id = id
"""

SORTED_LEADERBOARDS = f"""
SELECT sort_key, direction,
    (row_number() OVER (PARTITION BY sort_key, direction ORDER BY sign * sort_value, place))::INT
        AS rank,
    id, name, sort_value
FROM (
    SELECT rank AS place, id, name,
        unnest(['stars', 'forks', 'commit_count', 'health_score']) AS sort_key,
        coalesce(unnest([stars, forks, commit_count, health_score]), -1) AS sort_value
    FROM ({TOP_REPOSITORIES})
), (VALUES ('asc', 1), ('desc', -1)) AS directions(direction, sign)
"""

COMMIT_TREND = """
SELECT commit_date::DATE AS period, language, count(*) AS commit_count
FROM commits JOIN repositories r ON r.id = repo_id WHERE commit_date IS NOT NULL GROUP BY ALL
"""

DAILY_COMMIT_TOTALS = f"""
SELECT period, sum(commit_count)::BIGINT AS commit_count FROM ({COMMIT_TREND}) GROUP BY period
"""

RECENT_PERIODS = (
    f"SELECT period FROM ({DAILY_COMMIT_TOTALS}) ORDER BY period DESC LIMIT 30"
)

LANGUAGE_DEBUTS = f"""
SELECT language, min(period) AS debut FROM ({COMMIT_TREND}) WHERE language <> '' GROUP BY ALL
"""

TREND_LANGUAGES = f"""
SELECT position, language FROM ({first_rows(LANGUAGE_DEBUTS, "debut, language", 5, "position")})
"""

COMMIT_SERIES = f"""
SELECT position AS series_pos, language, period, (
    SELECT coalesce(sum(commit_count), 0)::BIGINT FROM ({COMMIT_TREND}) t
    WHERE t.period = days.period AND (position = 0 OR t.language = series.language)
) AS commit_count
FROM ({TREND_LANGUAGES} UNION ALL SELECT 0, NULL) series, ({RECENT_PERIODS}) days
"""

COMMIT_HEATMAP = f"""
SELECT period, commit_count,
    CASE WHEN commit_count < 0.25 * peak THEN 1 WHEN commit_count < 0.5 * peak THEN 2
        WHEN commit_count < 0.75 * peak THEN 3 ELSE 4 END AS level
FROM (SELECT *, max(commit_count) OVER () AS peak FROM ({DAILY_COMMIT_TOTALS}))
ORDER BY period DESC LIMIT 364
"""

COMMIT_FORECAST = f"""
SELECT (row_number() OVER (ORDER BY period))::INT AS position, period::VARCHAR AS label,
    commit_count AS measured,
    CASE WHEN period = max(period) OVER () THEN commit_count::DOUBLE END AS projected
FROM (SELECT * FROM ({DAILY_COMMIT_TOTALS}) ORDER BY period DESC LIMIT 12)
UNION ALL
SELECT points + step, 'Wk+' || step, NULL, value
FROM ({line_forecast(f"SELECT 0 AS key, * FROM ({DAILY_COMMIT_TOTALS})")})
"""

LANGUAGE_COMMIT_FORECASTS = f"""
SELECT key AS language, step, points, value
FROM ({line_forecast(f"SELECT language AS key, * FROM ({COMMIT_TREND}) WHERE key IS NOT NULL")})
"""

DAILY_REPO_COMMITS = """
SELECT repo_id AS key, commit_date::DATE AS period, count(*) AS commit_count
FROM commits WHERE commit_date IS NOT NULL GROUP BY ALL
"""

REPO_COMMIT_FORECASTS = f"""
SELECT key AS repo_id, step, coalesce(points, 0) AS points, coalesce(value, 0) AS value
FROM (SELECT id AS key, unnest([1, 2, 3, 4]) AS step FROM repositories)
LEFT JOIN ({line_forecast(DAILY_REPO_COMMITS)}) USING (key, step)
"""

COMMIT_FORECAST_BACKTEST = f"""
WITH entries AS (
    SELECT language, commit_count, row_number() OVER (PARTITION BY language ORDER BY period) AS x
    FROM ({COMMIT_TREND}) WHERE language IS NOT NULL
), lines AS (
    SELECT origin.language, origin.x, origin.commit_count,
        regr_slope(past.commit_count, past.x - origin.x) AS slope,
        regr_intercept(past.commit_count, past.x - origin.x) AS intercept
    FROM entries origin
    JOIN entries past ON past.language = origin.language AND origin.x - past.x BETWEEN 0 AND 11
    WHERE origin.x >= 12 GROUP BY ALL
), trials AS (
    SELECT lines.*, (later.x - lines.x)::INT AS step, later.commit_count AS actual
    FROM lines
    JOIN entries later ON later.language = lines.language AND later.x - lines.x BETWEEN 1 AND 4
)
SELECT language, step, count(*) AS trials,
    round(avg(abs(greatest(intercept + slope * step, 0) - actual))::DECIMAL(28, 11), 6)::DOUBLE
        AS mae,
    round(avg(abs(commit_count - actual))::DECIMAL(28, 11), 6)::DOUBLE AS naive_mae
FROM trials GROUP BY language, step
"""

EXPORT_LISTING = f"""
SELECT feed, period, row_key, value::DOUBLE AS value FROM (
    SELECT 'commit_trend', period, language, commit_count FROM ({COMMIT_TREND})
    UNION ALL SELECT 'overview_counts', NULL, metric, row_count FROM ({OVERVIEW_COUNTS})
    UNION ALL SELECT 'language_share', NULL, language, repo_count FROM ({LANGUAGE_SHARE})
    UNION ALL SELECT 'contributor_leaderboard', NULL, username, score FROM ({TOP_CONTRIBUTORS})
    UNION ALL SELECT 'top_health', NULL, repo_id::VARCHAR, health_score FROM ({TOP_HEALTH})
    UNION ALL SELECT 'top_repositories', NULL, id::VARCHAR, stars FROM ({TOP_REPOSITORIES})
) AS listed(feed, period, row_key, value)
"""
