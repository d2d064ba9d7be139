"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from __future__ import annotations

from forgesight.queries.collection_sql import (
    AFTER_LOAD,
    COMMIT_RECORDS,
    PAGE_ITEMS,
    WITH_MERGES,
)
from forgesight.queries.summaries_sql import REPO_HEALTH_SCORES

LOADED_INVENTORY = f"""
{WITH_MERGES}
FROM (
    {AFTER_LOAD}
    SELECT id AS repo_id, full_name, stars, collected_at,
        (SELECT count(*) FROM contributors c WHERE c.repo_id = r.id) AS contributor_count,
        (SELECT count(*) FROM commits c WHERE c.repo_id = r.id) AS commit_count,
        (SELECT count(*) FROM pull_requests c WHERE c.repo_id = r.id) AS pull_count,
        (SELECT count(merged_at) FROM pull_requests c WHERE c.repo_id = r.id) AS merged_count,
        (SELECT count(*) FROM issues c WHERE c.repo_id = r.id) AS issue_count,
        (SELECT count(closed_at) FROM issues c WHERE c.repo_id = r.id) AS closed_count
    FROM repositories r
)
"""

COMMIT_SIGHTINGS = f"""
WITH records AS MATERIALIZED (
    SELECT items.*, id AS repo_id FROM ({PAGE_ITEMS}) items LEFT JOIN repositories USING (full_name)
    WHERE page BETWEEN 1 AND 3
)
FROM ({COMMIT_RECORDS}) WHERE ok
"""

LIVE_COMMIT_TREND = f"""
SELECT commit_date::DATE AS period, language, count(*) AS commit_count
FROM (
    SELECT repo_id, commit_date FROM commits
    UNION ALL
    SELECT repo_id, commit_date FROM ({COMMIT_SIGHTINGS}) ANTI JOIN commits USING (sha)
    WHERE repo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sha ORDER BY fetched_at, full_name, page, pos) = 1
)
JOIN repositories ON id = repo_id WHERE commit_date IS NOT NULL GROUP BY ALL
"""

FINAL_COMMIT_TREND = f"""
WITH in_time AS (
    SELECT *, commit_date::DATE AS period FROM ({COMMIT_SIGHTINGS})
    WHERE commit_date BETWEEN fetched_at - INTERVAL 7 DAY AND fetched_at + INTERVAL 1 HOUR
), once_each AS (
    FROM in_time
    QUALIFY row_number() OVER (PARTITION BY period, sha ORDER BY fetched_at, full_name) = 1
), clock AS (
    SELECT commit_date AS time FROM in_time UNION ALL SELECT fetched_at FROM api_responses
)
SELECT period, language, count(*) AS commit_count FROM once_each JOIN repositories ON id = repo_id
WHERE period + INTERVAL 1 DAY <= (SELECT max(time) FROM clock) - INTERVAL 169 HOUR
GROUP BY ALL
"""

LIVE_REPO_HEALTH = f"""
SELECT repo_id,
    (SELECT count(*) FROM pull_requests p WHERE p.repo_id = h.repo_id) AS total_prs,
    (SELECT count(closed_at - created_at) FROM issues i WHERE i.repo_id = h.repo_id)
        AS resolved_issues,
    health_score
FROM ({REPO_HEALTH_SCORES}) h
"""

ACCEPTED_POLLS = """
WITH RECURSIVE passed(repo_id, seq, collected_at) AS (
    SELECT repo_id, min(seq), arg_min(collected_at, seq) FROM repo_observations GROUP BY repo_id
    UNION ALL
    SELECT repo_id, min(next.seq), arg_min(next.collected_at, next.seq)
    FROM passed JOIN repo_observations next USING (repo_id)
    WHERE next.seq > passed.seq AND next.collected_at >= passed.collected_at + INTERVAL 6 HOUR
    GROUP BY repo_id
)
SELECT DISTINCT * FROM repo_observations SEMI JOIN passed USING (seq)
"""

DAILY_STARS = """
SELECT repo_id, collected_at::DATE AS period, count(*) AS polls,
    first(stars ORDER BY collected_at, seq) FILTER (stars IS NOT NULL) AS first_stars,
    last(stars ORDER BY collected_at, seq) FILTER (stars IS NOT NULL) AS last_stars,
    max(stars) AS peak_stars
FROM (SELECT DISTINCT * FROM repo_observations) GROUP BY ALL
"""
