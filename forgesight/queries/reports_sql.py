"""DuckDB SQL for historical trends, comparisons and network analysis.

These queries are written for readability rather than scale.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from forgesight.queries.summaries_sql import (
    AS_OF,
    AUTHOR_COMMIT_COUNTS,
    ISSUE_RESOLUTION_STATS,
    PR_SUCCESS_RATES,
    REPO_HEALTH_SCORES,
    SECONDS_TO_CLOSE,
    health_score_sql,
    round_quotient,
    seconds_until,
)


def normalize_name(column: str) -> str:
    """Build a SQL expression that trims spaces from a name and lowercases its ASCII letters."""
    return f"translate(trim({column}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def stars_at(as_of_expr: str) -> str:
    """Build SQL for each repository's latest non-null star count at or before `as_of_expr`."""
    return f"""
    SELECT repo_id, first(stars ORDER BY collected_at DESC, seq DESC) AS stars
    FROM repo_observations WHERE stars IS NOT NULL AND collected_at <= {as_of_expr} GROUP BY repo_id
    """


def filter_by_language(table_name: str) -> str:
    """Build a correlated subquery fragment that filters a table by repository language.

    The language comes from the outer query, which must use the alias `l`.
    """
    return f"{table_name} WHERE repo_id IN (SELECT id FROM repositories WHERE language = l.language)"


MONTHLY_STARS = """
SELECT repo_id, date_trunc('month', collected_at)::DATE AS month,
    first(stars ORDER BY collected_at DESC, seq DESC) AS stars
FROM repo_observations WHERE stars IS NOT NULL GROUP BY ALL
"""

LANGUAGE_STAR_GROWTH = f"""
SELECT *,
    (row_number() OVER (PARTITION BY month ORDER BY growth_pct DESC NULLS LAST, language))::INT
        AS rank
FROM (
    SELECT later.month, language, count(*) AS repo_count,
        sum(earlier.stars)::BIGINT AS stars_before, sum(later.stars)::BIGINT AS stars_after,
        100 * (stars_after - stars_before) / nullif(stars_before, 0) AS growth_pct
    FROM ({MONTHLY_STARS}) later
    JOIN ({MONTHLY_STARS}) earlier
        ON earlier.repo_id = later.repo_id AND earlier.month + INTERVAL 1 MONTH = later.month
    JOIN repositories ON id = later.repo_id
    WHERE language IS NOT NULL GROUP BY later.month, language
)
"""

TRENDING_REPOSITORIES = f"""
SELECT language,
    (row_number() OVER (PARTITION BY language ORDER BY gain DESC, repo_id))::INT AS rank,
    * EXCLUDE (language)
FROM (
    SELECT language, repo_id, full_name, earlier.stars AS stars_before, later.stars AS stars_now,
        stars_now::BIGINT - stars_before AS gain
    FROM ({stars_at(AS_OF)}) later
    JOIN ({stars_at(f"{AS_OF} - INTERVAL 30 DAY")}) earlier USING (repo_id)
    JOIN repositories ON id = repo_id
    WHERE language IS NOT NULL
)
QUALIFY rank <= 10
"""

REPO_HEALTH_HISTORY = f"""
SELECT *, {health_score_sql("stars", "success_rate", "avg_resolution_days")} AS health_score FROM (
    SELECT repo_id, month, stars,
        (
            SELECT {round_quotient("100 * count(*) FILTER (merged_at < cutoff)", "count(*)")}::DOUBLE
            FROM pull_requests WHERE repo_id = m.repo_id AND created_at < cutoff
        ) AS success_rate,
        (
            SELECT {round_quotient(f"sum({SECONDS_TO_CLOSE})", "count(created_at) * 86400")}::DOUBLE
            FROM issues WHERE repo_id = m.repo_id AND closed_at < cutoff
        ) AS avg_resolution_days
    FROM (SELECT *, month + INTERVAL 1 MONTH AS cutoff FROM ({MONTHLY_STARS})) m
)
"""

ISSUE_BACKLOG_HISTORY = """
SELECT *, (sum(opened - closed) OVER (PARTITION BY repo_id ORDER BY month))::BIGINT AS backlog
FROM (
    SELECT repo_id, date_trunc('month', moment)::DATE AS month,
        count(*) FILTER (opens) AS opened, count(*) FILTER (NOT opens) AS closed
    FROM (
        SELECT repo_id, unnest([true, false]) AS opens,
            unnest([created_at, if(closed_at < created_at, created_at, closed_at)]) AS moment
        FROM issues WHERE repo_id IS NOT NULL AND created_at IS NOT NULL
    )
    WHERE moment IS NOT NULL GROUP BY ALL
)
"""

REPO_SCORECARD = f"""
SELECT repo_id, full_name, language, stars,
    (SELECT count(*) FROM contributors c WHERE c.repo_id = r.id) AS contributors_count,
    (SELECT count(*) FROM commits c WHERE c.repo_id = r.id) AS commit_count,
    success_rate, avg_resolution_days, health_score,
    rank() OVER (PARTITION BY language ORDER BY health_score DESC) AS language_rank
FROM ({REPO_HEALTH_SCORES})
LEFT JOIN ({PR_SUCCESS_RATES}) USING (repo_id)
LEFT JOIN ({ISSUE_RESOLUTION_STATS}) USING (repo_id)
JOIN repositories r ON r.id = repo_id
"""

LANGUAGE_ECOSYSTEM_REPORT = f"""
SELECT *,
    (SELECT count(DISTINCT username) FROM {filter_by_language("contributors")}) AS people,
    (SELECT count(*) FROM {filter_by_language("commits")}) AS commit_count,
    (SELECT 100 * count(merged_at) / nullif(count(*), 0) FROM {filter_by_language("pull_requests")})
        AS success_rate,
    (SELECT avg({SECONDS_TO_CLOSE}) / 86400 FROM {filter_by_language("issues")}) AS avg_resolution_days
FROM (
    SELECT language, count(*) AS repo_count, sum(coalesce(stars, 0))::BIGINT AS total_stars
    FROM repositories WHERE language IS NOT NULL GROUP BY ALL
) l
"""

TOP_CONTRIBUTORS_BY_LANGUAGE = f"""
SELECT *, (total_contributions + commit_count) / 2 AS score,
    (row_number() OVER (PARTITION BY language ORDER BY score DESC, username))::INT AS rank
FROM (
    SELECT *, (SELECT count(*) FROM {filter_by_language("commits")} AND author = username) AS commit_count
    FROM (
        SELECT language, username, sum(contributions)::BIGINT AS total_contributions
        FROM contributors JOIN repositories r ON r.id = repo_id
        WHERE language IS NOT NULL AND contributions IS NOT NULL GROUP BY ALL
    ) l
)
QUALIFY rank <= 10
"""

MEMBERSHIPS = """
SELECT * FROM contributors WHERE repo_id IS NOT NULL AND NOT ends_with(username, '[bot]')
"""

CONTRIBUTOR_CONCENTRATION = f"""
SELECT repo_id, count(*) AS people, sum(contributions)::BIGINT AS total_contributions,
    first(username ORDER BY contributions DESC, username) AS top_username,
    100 * max(contributions)::BIGINT / total_contributions AS top_share_pct,
    1 + count(*) FILTER (2 * so_far < total) AS core_people
FROM (
    SELECT *, sum(contributions) OVER (PARTITION BY repo_id) AS total,
        sum(contributions) OVER (PARTITION BY repo_id ORDER BY contributions DESC, id) AS so_far
    FROM ({MEMBERSHIPS}) WHERE contributions > 0
)
GROUP BY repo_id
"""

AUTHOR_LOGIN_MATCHES = f"""
SELECT author, commit_count,
    CASE WHEN exact IS NOT NULL THEN 'exact' WHEN loose IS NOT NULL THEN 'loose' ELSE 'none' END
        AS match_kind,
    coalesce(exact, loose) AS username
FROM (
    SELECT *, (SELECT min(username) FROM contributors WHERE username = author) AS exact,
        (SELECT min(username) FROM contributors WHERE {normalize_name("username")} = {normalize_name("author")})
            AS loose
    FROM ({AUTHOR_COMMIT_COUNTS})
)
"""

RELATED_REPOSITORIES = f"""
WITH teams AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id) AS size
    FROM (SELECT DISTINCT repo_id, username FROM ({MEMBERSHIPS}))
)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared_people,
    shared_people / (a.size + b.size - shared_people) AS similarity
FROM teams a JOIN teams b ON a.username = b.username AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.size, b.size HAVING shared_people >= 2 AND similarity >= 0.25
"""

REPO_COMMUNITIES = f"""
WITH RECURSIVE members AS (
    SELECT repo_id, min(repo_id) OVER (PARTITION BY username) AS home
    FROM ({MEMBERSHIPS}) WHERE repo_id IN (SELECT id FROM repositories)
), links(source, target) AS (
    SELECT repo_id, home FROM members UNION SELECT home, repo_id FROM members
), reached(repo_id, origin) AS (
    SELECT id, id FROM repositories
    UNION
    SELECT target, origin FROM reached JOIN links ON source = repo_id WHERE origin < target
)
SELECT repo_id, min(origin) AS community_id,
    count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM reached GROUP BY repo_id
"""

EXACT_PEOPLE_BY_LANGUAGE = """
SELECT if(grouping(language) = 0, 'language', 'all') AS scope, language,
    count(*) AS pair_count, count(DISTINCT username) AS people
FROM contributors JOIN repositories r ON r.id = repo_id GROUP BY ROLLUP (language)
"""

EXACT_ROLLING_ACTIVE_AUTHORS = """
WITH dated AS (
    SELECT language, commit_date::DATE AS day, author
    FROM commits JOIN repositories r ON r.id = repo_id
)
SELECT language, period, count(*) AS commit_count, count(DISTINCT author) AS active_authors
FROM (SELECT DISTINCT language, day AS period FROM dated) JOIN dated USING (language)
WHERE period - day BETWEEN 0 AND 27 GROUP BY ALL
"""

SORTED_RESOLUTION_DAYS = f"""
SELECT kind, language, count(*) AS n, list(span / 86400 ORDER BY span) AS spans
FROM (
    SELECT 'issue' AS kind, repo_id, {seconds_until("closed_at")} AS span FROM issues
    UNION ALL SELECT 'pull_request', repo_id, {seconds_until("merged_at")} FROM pull_requests
)
JOIN repositories ON id = repo_id WHERE span IS NOT NULL GROUP BY ALL
"""

TECHNOLOGY_TRENDS = """
WITH taken AS (
    SELECT id, language, date_trunc('month', created_at)::DATE AS born FROM repositories
    WHERE language IS NOT NULL AND created_at < '2024-02-01'
), calendar AS (
    SELECT language,
        unnest(generate_series(min(born), DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS month
    FROM taken GROUP BY language
), counted AS (
    SELECT month, language, count(*) FILTER (born = month) AS new_repos, count(*) AS repo_count
    FROM calendar JOIN taken USING (language) WHERE born <= month GROUP BY ALL
), activity AS (
    SELECT date_trunc('month', commit_date)::DATE AS month, language, count(*) AS n
    FROM commits JOIN taken ON taken.id = repo_id GROUP BY ALL
), figures AS (
    SELECT counted.*, 100 * new_repos / nullif(repo_count - new_repos, 0) AS growth_pct,
        coalesce(n, 0) AS commit_count
    FROM counted LEFT JOIN activity USING (month, language)
)
SELECT *, repo_count = max(repo_count) OVER rivals AS is_most_used,
    coalesce(growth_pct > 0 AND growth_pct = max(growth_pct) OVER rivals, false)
        AS is_fastest_growing,
    commit_count > 0 AND commit_count = max(commit_count) OVER rivals AS is_most_active
FROM figures WINDOW rivals AS (PARTITION BY month)
"""
