"""DuckDB SQL for features, labels and baselines. Fitted models have no SQL equivalent."""

from __future__ import annotations

from forgesight.queries.collection_sql import AFTER_LOAD, WITH_MERGES
from forgesight.queries.summaries_sql import REPO_HEALTH_SCORES

REPO_FEATURES = """
SELECT id AS repo_id, stars, forks,
    (SELECT count(*) FROM contributors c WHERE c.repo_id = repositories.id) AS contributors_count,
    (SELECT count(*) FROM commits c WHERE c.repo_id = repositories.id) AS commit_frequency
FROM repositories
"""

METRICS_AFTER_LOAD = f"""
{WITH_MERGES}
FROM (
    {AFTER_LOAD}
    SELECT features.*, full_name, health_score FROM ({REPO_FEATURES}) features
    JOIN ({REPO_HEALTH_SCORES}) USING (repo_id) JOIN repositories ON id = repo_id
)
"""

MOST_STARRED_FEATURES = f"{REPO_FEATURES} ORDER BY stars DESC NULLS FIRST, id LIMIT 50"

TRAINING_SET = f"""
SELECT *, stars + forks / 2 + commit_frequency * 0.1::DOUBLE + 10 AS target_stars_next_month,
    ('0x' || left(md5('42:' || repo_id), 8))::BIGINT / 2 ** 32 < 0.2 AS is_test
FROM ({REPO_FEATURES}) WHERE stars IS NOT NULL AND forks IS NOT NULL
"""

LABELLED_POLLS = """
WITH polls AS (SELECT DISTINCT * FROM repo_observations WHERE stars IS NOT NULL)
SELECT polls.*, later.collected_at AS target_at, later.stars AS target_stars
FROM polls
ASOF JOIN (SELECT repo_id, collected_at, arg_min(stars, seq) AS stars FROM polls GROUP BY ALL) later
    ON later.repo_id = polls.repo_id AND polls.collected_at + INTERVAL 30 DAY <= later.collected_at
"""

OBSERVED_GROWTH_LABELS = f"SELECT * EXCLUDE (forks) FROM ({LABELLED_POLLS})"

GROWTH_BASELINE_METRICS = f"""
WITH labelled AS MATERIALIZED (
    SELECT *, (
        SELECT count(*) FROM commits c WHERE c.repo_id = p.repo_id AND commit_date <= p.collected_at
    ) AS commits_to_date
    FROM ({LABELLED_POLLS}) p WHERE forks IS NOT NULL
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{baseline_name}' AS predictor, count(*) AS n, avg(abs(miss)) AS mae,
        1 - avg(miss * miss) / nullif(var_pop(target_stars), 0) AS r2
    FROM (SELECT target_stars, {prediction_expr} - target_stars AS miss FROM labelled)
    """
    for baseline_name, prediction_expr in (
        ("no_change", "stars::DOUBLE"),
        ("label_formula", "stars + forks / 2 + commits_to_date / 10 + 10"),
    )
)
