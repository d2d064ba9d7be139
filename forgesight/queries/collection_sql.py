"""Discovery, paging, validation and merging in DuckDB's SQL."""

from __future__ import annotations

from forgesight.queries.dashboard_sql import first_rows
from forgesight.queries.summaries_sql import AS_OF, SUMMARY_LISTING
from forgesight.schemas import BASE_TABLES

# The limits of signed 32-bit and 64-bit integers are those of these two types.
INT, LONG = "INTEGER", "BIGINT"


def text(path: str) -> str:
    """The content of a key of column `item`."""
    return f"json_extract_string(item, '$.{path}')"


def time(path: str) -> str:
    """A key's time if it is real and written in exactly the API's form; else null."""
    form = "'%Y-%m-%dT%H:%M:%SZ'"
    parsed = f"try_strptime({text(path)}, {form})"
    is_exact = f"strftime({parsed}, {form}) = {text(path)} AND year({parsed}) BETWEEN 1 AND 9999"
    return f"CASE WHEN {is_exact} THEN {parsed} END"


def holds(path: str, kind: str, *others: str) -> str:
    """Whether a key holds `kind` or is one of `others`, which may be 'NULL' and 'ABSENT'."""
    found = f"coalesce(json_type(item, '$.{path}'), 'ABSENT')"
    if kind in (INT, LONG):
        fits = (
            f"{found} LIKE '%BIGINT' AND try_cast({text(path)} AS {kind}) IS NOT NULL"
        )
    elif kind == "TIME":
        fits = (
            f"{found} = 'VARCHAR' AND ({text(path)} = '' OR {time(path)} IS NOT NULL)"
        )
    else:
        fits = f"{found} = '{kind}'"
    return " OR ".join([fits, *[f"{found} = '{other}'" for other in others]])


def checked(rows: str, kept: str, checks: list[str], **columns: str) -> str:
    """`kept`, then `ok` for whether all checks pass, then `columns`, which are null unless so."""
    values = ", ".join(
        f"if(ok, {value}, NULL) AS {name}" for name, value in columns.items()
    )
    passed = " AND ".join(f"({check})" for check in checks)
    return f"SELECT {kept}, ok, {values} FROM (SELECT *, {passed} AS ok FROM ({rows}))"


# DuckDB also takes trailing commas, NaN and Infinity, so these are sought outside the strings.
BODY_AS_JSON = r"""
CASE WHEN json_valid(body) AND NOT regexp_matches(
    regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
) THEN body::JSON END
"""

RESPONSES = f"""
SELECT full_name, fetched_at, entity, page, {BODY_AS_JSON} AS document,
    CASE WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)::INT END AS size
FROM (SELECT DISTINCT * FROM api_responses)
"""

COLLECTION_COVERAGE = f"""
WITH slots AS (
    SELECT full_name, fetched_at, entity, unnest(generate_series(1, last_page))::INT AS page
    FROM (SELECT DISTINCT full_name, fetched_at FROM api_responses),
        (VALUES ('contributors', 5), ('commits', 3), ('pulls', 3), ('issues', 3))
            AS lists(entity, last_page)
), stops AS (
    SELECT slots.*, size, CASE WHEN landed.page IS NULL THEN 'missing_page'
        WHEN size IS NULL THEN 'bad_page' WHEN size = 0 THEN 'end' END AS reason
    FROM slots LEFT JOIN ({RESPONSES}) landed USING (full_name, fetched_at, entity, page)
), marked AS (
    SELECT *, count(reason) OVER (PARTITION BY full_name, fetched_at, entity ORDER BY page) = 0
        AS is_read
    FROM stops
)
SELECT full_name, fetched_at, entity, coalesce(arg_min(reason, page), 'page_limit') AS stop_reason,
    (count(*) FILTER (is_read))::INT AS pages_read,
    coalesce(sum(size) FILTER (is_read), 0)::BIGINT AS item_count
FROM marked GROUP BY ALL
"""

PAGE_ITEMS = f"""
SELECT full_name, fetched_at, entity, page, unnest(range(size))::INT AS pos,
    unnest(json_extract(document, '$[*]')) AS item
FROM ({RESPONSES}) WHERE size > 0
"""

ITEMS_READ = f"""
SELECT items.* FROM ({PAGE_ITEMS}) items
JOIN ({COLLECTION_COVERAGE}) USING (full_name, fetched_at, entity)
WHERE page BETWEEN 1 AND pages_read
"""

REPOSITORY_OBJECTS = f"""
SELECT full_name AS requested_name, fetched_at AS collected_at, document AS item
FROM ({RESPONSES}) WHERE entity = 'repository' AND page = 1
"""

NORMALIZED_REPOSITORIES = checked(
    REPOSITORY_OBJECTS,
    "requested_name, collected_at",
    [
        holds("id", LONG),
        holds("name", "VARCHAR"),
        holds("full_name", "VARCHAR"),
        holds("stargazers_count", INT, "NULL"),
        holds("forks_count", INT, "NULL"),
        holds("watchers_count", INT, "NULL"),
        holds("open_issues_count", INT, "NULL"),
        holds("language", "VARCHAR", "NULL"),
        holds("created_at", "TIME", "NULL"),
    ],
    id=f"{text('id')}::BIGINT",
    name=text("name"),
    full_name=text("full_name"),
    stars=f"{text('stargazers_count')}::INT",
    forks=f"{text('forks_count')}::INT",
    watchers=f"{text('watchers_count')}::INT",
    open_issues=f"{text('open_issues_count')}::INT",
    language=text("language"),
    created_at=time("created_at"),
)

WITH_RECORDS = f"""
WITH RECURSIVE objects AS MATERIALIZED ({NORMALIZED_REPOSITORIES}), records AS MATERIALIZED (
    SELECT items.*, objects.id AS repo_id FROM ({ITEMS_READ}) items
    LEFT JOIN objects ON requested_name = items.full_name AND collected_at = fetched_at
    WHERE entity <> 'issues' OR json_type(item, '$.pull_request') IS NULL
)
"""

ITEM_PLACE = "full_name, fetched_at, page, pos, repo_id"

CONTRIBUTOR_RECORDS = checked(
    "FROM records WHERE entity = 'contributors'",
    ITEM_PLACE,
    [holds("login", "VARCHAR"), holds("contributions", INT, "NULL")],
    username=text("login"),
    contributions=f"{text('contributions')}::INT",
)

COMMIT_RECORDS = checked(
    "FROM records WHERE entity = 'commits'",
    ITEM_PLACE,
    [
        holds("sha", "VARCHAR"),
        holds("commit", "OBJECT", "NULL", "ABSENT"),
        holds("commit.author", "OBJECT", "NULL", "ABSENT"),
        holds("commit.author.name", "VARCHAR", "NULL", "ABSENT"),
        holds("commit.author.date", "TIME", "NULL", "ABSENT"),
        holds("commit.message", "VARCHAR", "NULL", "ABSENT"),
    ],
    sha=text("sha"),
    author=text("commit.author.name"),
    commit_date=time("commit.author.date"),
    message=f"left(coalesce({text('commit.message')}, ''), 500)",
)

TICKET_CHECKS = [
    holds("id", LONG),
    holds("state", "VARCHAR", "NULL"),
    holds("created_at", "TIME", "NULL"),
    holds("closed_at", "TIME", "NULL"),
]
TICKET_COLUMNS = {
    "id": f"{text('id')}::BIGINT",
    "status": text("state"),
    "created_at": time("created_at"),
    "closed_at": time("closed_at"),
}

PULL_REQUEST_RECORDS = checked(
    "FROM records WHERE entity = 'pulls'",
    ITEM_PLACE,
    [*TICKET_CHECKS, holds("merged_at", "TIME", "NULL")],
    **TICKET_COLUMNS,
    merged_at=time("merged_at"),
)

ISSUE_RECORDS = checked(
    "FROM records WHERE entity = 'issues'", ITEM_PLACE, TICKET_CHECKS, **TICKET_COLUMNS
)

NORMALIZED_CONTRIBUTORS = WITH_RECORDS + CONTRIBUTOR_RECORDS
NORMALIZED_COMMITS = WITH_RECORDS + COMMIT_RECORDS
NORMALIZED_PULL_REQUESTS = WITH_RECORDS + PULL_REQUEST_RECORDS
NORMALIZED_ISSUES = WITH_RECORDS + ISSUE_RECORDS

TIME_FIELD_PROFILE = WITH_RECORDS + " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, '{path}' AS field, count(parsed) AS parsed_count,
        count(*) FILTER (coalesce(content, '') = '') AS empty_count,
        count(*) - parsed_count - empty_count AS bad_count,
        min(parsed) AS earliest, max(parsed) AS latest
    FROM (
        SELECT {text(path)} AS content, {time(path)} AS parsed
        FROM (
            SELECT entity, item FROM records
            UNION ALL SELECT 'repository', item FROM ({REPOSITORY_OBJECTS})
        )
        WHERE entity = '{entity}' AND json_type(item) = 'OBJECT'
    )
    """
    for entity, path in (
        ("repository", "created_at"),
        ("commits", "commit.author.date"),
        ("pulls", "created_at"),
        ("pulls", "closed_at"),
        ("pulls", "merged_at"),
        ("issues", "created_at"),
        ("issues", "closed_at"),
    )
)

# `registered` takes the fetches of new ids one at a time, with the ids and names let in so far.
WITH_OUTCOMES = f"""
{WITH_RECORDS},
contributor_records AS MATERIALIZED ({CONTRIBUTOR_RECORDS}),
commit_records AS MATERIALIZED ({COMMIT_RECORDS}),
pull_records AS MATERIALIZED ({PULL_REQUEST_RECORDS}),
issue_records AS MATERIALIZED ({ISSUE_RECORDS}),
spoiled(requested_name, collected_at) AS (
    SELECT full_name, fetched_at FROM ({COLLECTION_COVERAGE}) WHERE stop_reason = 'bad_page'
    UNION ALL SELECT full_name, fetched_at FROM contributor_records WHERE NOT ok
    UNION ALL SELECT full_name, fetched_at FROM commit_records WHERE NOT ok
    UNION ALL SELECT full_name, fetched_at FROM pull_records WHERE NOT ok
    UNION ALL SELECT full_name, fetched_at FROM issue_records WHERE NOT ok
),
sound AS MATERIALIZED (
    FROM objects ANTI JOIN spoiled USING (requested_name, collected_at) WHERE ok
),
claims AS MATERIALIZED (
    SELECT requested_name, collected_at, id, full_name,
        full_name IN (SELECT full_name FROM repositories) AS name_is_stored,
        row_number() OVER (ORDER BY collected_at, requested_name) AS turn
    FROM sound ANTI JOIN repositories USING (id)
),
registered(turn, refused, ids, names) AS (
    SELECT 0::BIGINT, false, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT turn, is_new AND is_taken,
        if(is_new AND NOT is_taken, list_append(ids, id), ids),
        if(is_new AND NOT is_taken, list_append(names, full_name), names)
    FROM (
        SELECT claims.*, ids, names, NOT list_contains(ids, id) AS is_new,
            name_is_stored OR list_contains(names, full_name) AS is_taken
        FROM registered JOIN claims ON claims.turn = registered.turn + 1
    )
),
outcomes AS MATERIALIZED (
    SELECT requested_name AS full_name, collected_at AS fetched_at,
        CASE WHEN sound.id IS NULL THEN 'malformed' WHEN refused THEN 'name_taken'
            ELSE 'accepted' END AS outcome,
        sound.id AS repo_id
    FROM (SELECT DISTINCT full_name, fetched_at FROM api_responses)
        AS fetches(requested_name, collected_at)
    LEFT JOIN sound USING (requested_name, collected_at)
    LEFT JOIN claims USING (requested_name, collected_at)
    LEFT JOIN registered USING (turn)
)
"""

FETCH_OUTCOMES = f"{WITH_OUTCOMES} FROM outcomes"


def merged(
    table: str, records: str, key: str, fixed: list[str], refreshed: list[str]
) -> str:
    """A base table after the accepted `records`, with whether each row is new or updated."""
    order = ("fetched_at", "full_name", "page", "pos")
    accepted = f"""
        SELECT *, fetched_at AS collected_at FROM ({records})
        SEMI JOIN (FROM outcomes WHERE outcome = 'accepted') USING (full_name, fetched_at)
    """
    earliest, latest = (
        f"{accepted} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY "
        f"{', '.join(f'{name} {direction}' for name in order)}) = 1"
        for direction in ("ASC", "DESC")
    )
    keeps = "latest.collected_at IS NULL OR stored.collected_at > latest.collected_at"
    updates = {name: f"if({keeps}, stored.{name}, latest.{name})" for name in refreshed}
    values = {
        name: f"if(stored.id IS NULL, earliest.{name}, stored.{name})" for name in fixed
    }
    differs = [
        f"{value} IS DISTINCT FROM stored.{name}" for name, value in updates.items()
    ]
    return f"""
    SELECT stored.id AS stored_id, {key},
        {", ".join(f"{value} AS {name}" for name, value in (values | updates).items())},
        stored.id IS NULL AS is_new,
        stored.id IS NOT NULL AND ({" OR ".join(differs) or "false"}) AS is_updated
    FROM {table} stored
    FULL JOIN ({earliest}) earliest USING ({key})
    LEFT JOIN ({latest}) latest USING ({key})
    """


REPOSITORY_MERGE = merged(
    "(SELECT * RENAME (full_name AS own_name) FROM repositories)",
    """
    SELECT 1 AS page, 0 AS pos,
        * RENAME (full_name AS own_name, requested_name AS full_name, collected_at AS fetched_at)
    FROM objects
    """,
    "id",
    ["name", "own_name", "language", "created_at"],
    ["stars", "forks", "watchers", "open_issues", "collected_at"],
)
CONTRIBUTOR_MERGE = merged(
    "contributors",
    "FROM contributor_records",
    "repo_id, username",
    [],
    ["contributions", "collected_at"],
)
COMMIT_MERGE = merged(
    "commits",
    "FROM commit_records",
    "sha",
    ["repo_id", "author", "commit_date", "message", "collected_at"],
    [],
)
PULL_REQUEST_MERGE = merged(
    "pull_requests",
    "FROM pull_records",
    "id",
    ["repo_id", "created_at"],
    ["status", "closed_at", "merged_at", "collected_at"],
)
ISSUE_MERGE = merged(
    "issues",
    "FROM issue_records",
    "id",
    ["repo_id", "created_at"],
    ["status", "closed_at", "collected_at"],
)

WITH_MERGES = f"""
{WITH_OUTCOMES},
merged_repositories AS MATERIALIZED (
    SELECT * RENAME (own_name AS full_name) FROM ({REPOSITORY_MERGE})
),
merged_contributors AS MATERIALIZED ({CONTRIBUTOR_MERGE}),
merged_commits AS MATERIALIZED ({COMMIT_MERGE}),
merged_pull_requests AS MATERIALIZED ({PULL_REQUEST_MERGE}),
merged_issues AS MATERIALIZED ({ISSUE_MERGE})
"""

# Within a query that starts with `WITH_MERGES`, this makes the tables' names mean their new state.
AFTER_LOAD = "WITH " + ", ".join(
    f"{name} AS (FROM merged_{name})" for name in BASE_TABLES
)

MERGED_REPOSITORIES = f"""
{WITH_MERGES}
SELECT id, name, full_name, stars, forks, watchers, open_issues, language, created_at, collected_at
FROM merged_repositories
"""

MERGED_CONTRIBUTORS = f"""
{WITH_MERGES} SELECT stored_id, repo_id, username, contributions, collected_at
FROM merged_contributors
"""

MERGED_COMMITS = (
    f"{WITH_MERGES} SELECT * EXCLUDE (is_new, is_updated) FROM merged_commits"
)

MERGED_PULL_REQUESTS = f"""
{WITH_MERGES}
SELECT id, repo_id, status, created_at, closed_at, merged_at, collected_at FROM merged_pull_requests
"""

MERGED_ISSUES = f"""
{WITH_MERGES} SELECT id, repo_id, status, created_at, closed_at, collected_at FROM merged_issues
"""

LOAD_REPORT = f"""
{WITH_MERGES}
SELECT table_name, repo_id, count(*) AS row_count, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (is_updated) AS updated
FROM (
    SELECT 'repositories', id, is_new, is_updated FROM merged_repositories
    UNION ALL SELECT 'contributors', repo_id, is_new, is_updated FROM merged_contributors
    UNION ALL SELECT 'commits', repo_id, is_new, is_updated FROM merged_commits
    UNION ALL SELECT 'pull_requests', repo_id, is_new, is_updated FROM merged_pull_requests
    UNION ALL SELECT 'issues', repo_id, is_new, is_updated FROM merged_issues
) AS loaded(table_name, repo_id, is_new, is_updated)
GROUP BY ALL
"""

HAS_PARENT = "WHERE repo_id IS NULL OR repo_id IN (SELECT id FROM repositories)"

LOADED_AND_SET_ASIDE = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{name}' AS table_name, {owner} AS repo_id, is_new, is_updated, collected_at,
        false AS is_aside
    FROM merged_{name}
    UNION ALL BY NAME
    SELECT '{name}' AS table_name, {owner} AS repo_id, true AS is_aside
    FROM main.{name} given WHERE id NOT IN (SELECT id FROM {name})
    """
    for name in BASE_TABLES
    for owner in ["id" if name == "repositories" else "repo_id"]
)

DATABASE_LOAD_REPORT = f"""
WITH repositories AS (FROM main.repositories QUALIFY id = min(id) OVER (PARTITION BY full_name)),
contributors AS (
    FROM main.contributors {HAS_PARENT}
    QUALIFY repo_id IS NULL OR id = min(id) OVER (PARTITION BY repo_id, username)
), commits AS (
    FROM main.commits {HAS_PARENT} QUALIFY sha IS NULL OR id = min(id) OVER (PARTITION BY sha)
), pull_requests AS (FROM main.pull_requests {HAS_PARENT}),
issues AS (FROM main.issues {HAS_PARENT})
SELECT table_name, repo_id, count(*) FILTER (NOT is_aside) AS row_count,
    count(*) FILTER (is_new) AS inserted, count(*) FILTER (is_updated) AS updated,
    count(*) FILTER (is_aside) AS set_aside, max(collected_at) AS last_collected_at
FROM ({WITH_MERGES} {LOADED_AND_SET_ASIDE}) GROUP BY ALL
"""

SUMMARY_CHANGES = f"""
{WITH_MERGES}
SELECT coalesce(old.table_name, new.table_name) AS table_name,
    coalesce(old.row_key, new.row_key) AS row_key,
    CASE WHEN old.table_name IS NULL THEN 'added' WHEN new.table_name IS NULL THEN 'removed'
        WHEN old.value IS DISTINCT FROM new.value THEN 'changed' END AS change,
    old.value AS old_value, new.value AS new_value
FROM ({SUMMARY_LISTING}) old
FULL JOIN ({AFTER_LOAD} {SUMMARY_LISTING}) new
    ON old.table_name = new.table_name AND old.row_key IS NOT DISTINCT FROM new.row_key
WHERE change IS NOT NULL
"""

SEARCH_HITS = """
SELECT query_pos,
    (row_number() OVER (PARTITION BY query_pos ORDER BY stars DESC, repo_id))::INT AS rank,
    repo_id, full_name, language, stars
FROM (
    SELECT *, list_position(
        ['Python', 'JavaScript', 'TypeScript', 'Go', 'Rust', 'Java', 'C++'], language
    ) AS query_pos
    FROM repo_catalog QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY indexed_at DESC) = 1
)
WHERE query_pos > 0 AND stars > 5000 QUALIFY rank <= 30
"""

RECENTLY_COLLECTED = f"""
SELECT full_name, collected_at FROM repositories WHERE collected_at > {AS_OF} - INTERVAL 6 HOUR
"""

DUE_HITS = f"""
SELECT * FROM ({SEARCH_HITS}) ANTI JOIN ({RECENTLY_COLLECTED}) USING (full_name)
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY query_pos, rank) = 1
"""

DISCOVERED_REPOSITORIES = f"""
SELECT position, full_name, language, stars
FROM ({first_rows(DUE_HITS, "query_pos, rank", 10, "position")})
"""

COLLECTION_REPORT = f"""
WITH picks AS MATERIALIZED ({DISCOVERED_REPOSITORIES}), picked AS MATERIALIZED (
    SELECT * FROM api_responses SEMI JOIN picks USING (full_name) WHERE fetched_at >= {AS_OF}
    QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY full_name)
)
SELECT position, full_name, fetched_at, coalesce(outcome, 'not_fetched') AS outcome,
    CASE WHEN outcome = 'accepted' THEN repo_id END AS repo_id,
    CASE WHEN outcome = 'accepted' THEN item_count END AS item_count
FROM picks LEFT JOIN (
    WITH api_responses AS (FROM picked)
    FROM (
        {WITH_OUTCOMES}
        SELECT *, (SELECT count(*) FROM records WHERE full_name = outcomes.full_name) AS item_count
        FROM outcomes
    )
) USING (full_name)
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
        count(*) AS row_count, count(*) - count({column}) AS null_count
    FROM {table}
    """
    for table, schema in BASE_TABLES.items()
    for position, column in enumerate(schema.names, start=1)
)

KEYED_ROWS = " UNION ALL ".join(
    [
        *[
            f"SELECT '{table}', 'primary_key', id::VARCHAR FROM {table}"
            for table in BASE_TABLES
        ],
        "SELECT 'repositories', 'unique', full_name FROM repositories",
        "SELECT 'contributors', 'unique', repo_id || '/' || username FROM contributors",
        "SELECT 'commits', 'unique', sha FROM commits",
        *[
            f"SELECT '{table}', 'not_null', '{column}' FROM {table} WHERE {column} IS NULL"
            for table, column in (
                *[(table, "id") for table in BASE_TABLES],
                ("repositories", "name"),
                ("repositories", "full_name"),
                ("contributors", "username"),
            )
        ],
        *[
            f"SELECT '{table}', 'foreign_key', repo_id::VARCHAR "
            f"FROM {table} ANTI JOIN repositories r ON r.id = repo_id"
            for table in ("contributors", "commits", "pull_requests", "issues")
        ],
    ]
)

CONSTRAINT_VIOLATIONS = f"""
SELECT table_name, rule, key_value, count(*) AS n
FROM ({KEYED_ROWS}) AS keyed(table_name, rule, key_value)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING n > 1 OR rule IN ('not_null', 'foreign_key')
"""
