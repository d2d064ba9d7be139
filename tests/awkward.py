"""A small synthetic dataset with many nulls, ties, duplicates, extremes and malformed payloads.

The data is skewed: one repository has a third of the child rows. All names and corrupted text are
synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import AS_OF, format_api_timestamp, days, hours_from_as_of

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
STORED_IDS = [-7, 0, *range(1, 58), 2**53 + 1]
NEW_IDS = range(900, 912)
HOT_REPO_ID = 3
LANGUAGES = ["Python"] * 6 + ["Go", "Go", "Go ", "python", "C++", "", None, "Ｚ", "😀"]
LOGINS = [f"dev{n}" for n in range(30)] + [
    "Dev1",
    "dev2 ",
    "",
    "zoë",
    "tidy[bot]",
    "x[BOT]",
]
AUTHORS = [
    *LOGINS,
    " DEV3 ",
    "\tdev4",
    "ZOË",
    "zoe\u0308",
    "root",
    "Ann Lee",
    None,
    None,
]
COUNTS = [
    None,
    0,
    -3,
    999,
    1000,
    1150,
    1250,
    1750,
    5000,
    5001,
    7000,
    999_999,
    1_250_000,
]
INVALID_TIMESTAMPS = [
    "2024-02-30T00:00:00Z",
    "2024-01-02T24:00:00Z",
    "2024-01-02T03:04:05+01:00",
    "2024-01-02T03:04:05.5Z",
    "2024-1-2T3:04:05Z",
    " 2024-01-02T03:04:05Z",
    "2024-01-02T03:04:05Z\n",
]
INVALID_VALUES = [
    None,
    "12",
    1.0,
    2.5,
    7,
    True,
    [],
    {},
    2**31,
    2**63,
    "",
    *INVALID_TIMESTAMPS,
]
INVALID_BODIES = [
    None,
    "",
    "null",
    "[1,]",
    "[] []",
    "[{}",
    "[NaN]",
    "['a']",
    '{"message":"no"}',
    "<p>",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables."""
    rng = _RandomDataGenerator(seed)
    return {
        "repositories": [_make_repository(rng, repo_id) for repo_id in STORED_IDS],
        "contributors": _make_contributors(rng),
        "commits": [_commit(rng, n) for n in range(900)],
        "pull_requests": [
            _make_issue_or_pull(rng, n) | {"merged_at": rng.maybe_time()}
            for n in range(250)
        ],
        "issues": [_make_issue_or_pull(rng, n) for n in range(250)],
        "api_responses": rng.with_copies(_make_responses(rng)),
        "repo_catalog": rng.with_copies(_make_catalog(rng)),
        "repo_observations": rng.with_copies([_make_poll(rng, n) for n in range(700)]),
        "predict_requests": rng.with_copies([_make_request(rng, n) for n in range(80)]),
        "repo_lookups": rng.with_copies(
            [
                {"request_id": n, "requested_at": AS_OF, "repo_id": rng.owner()}
                for n in range(80)
            ]
        ),
    }


class _RandomDataGenerator(Random):
    def one_in(self, n: int) -> bool:
        return self.randrange(n) == 0

    def owner(self) -> int | None:
        return (
            HOT_REPO_ID
            if self.one_in(3)
            else self.choice([None, 555, NEW_IDS[0], *STORED_IDS[:45]])
        )

    def count(self) -> int | None:
        if self.one_in(25):
            return self.choice([INT_MAX, INT_MIN])
        return self.choice(COUNTS) if self.one_in(2) else self.randrange(9_000)

    def time(self) -> datetime:
        if self.one_in(15):
            boundaries = [datetime(1970, 1, 1), datetime(2024, 1, 1), AS_OF, days(40)]
            return self.choice(boundaries) - timedelta(microseconds=self.randrange(2))
        return days(-self.randrange(1, 14_000) / 200) + timedelta(
            seconds=self.choice([0, 0.75])
        )

    def maybe_time(self) -> datetime | None:
        return None if self.one_in(5) else self.time()

    def collected(self) -> datetime | None:
        return self.choice(
            [
                None,
                hours_from_as_of(-6),
                hours_from_as_of(-6 + 1e-9),
                hours_from_as_of(-50),
                hours_from_as_of(-90),
                hours_from_as_of(2),
            ]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.sample(rows, len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))


def _make_repository(rng: _RandomDataGenerator, repo_id: int) -> dict:
    return {
        "id": repo_id,
        "name": f"r{repo_id % 9}",
        "full_name": f"o/r{repo_id}",
        **{name: rng.count() for name in ("stars", "forks", "watchers", "open_issues")},
        "language": rng.choice(LANGUAGES),
        "created_at": rng.maybe_time(),
        "collected_at": rng.collected(),
    }


def _make_contributors(rng: _RandomDataGenerator) -> list[dict]:
    pairs = dict.fromkeys((rng.owner(), rng.choice(LOGINS)) for _ in range(220))
    shared_repo_pairs = [
        (repo_id, login) for repo_id in (50, 51, 556) for login in ("left", "right")
    ]
    return [
        {
            "id": contributor_id,
            "repo_id": repo_id,
            "username": login,
            "contributions": None if login == "dev9" else rng.count(),
            "collected_at": rng.collected(),
        }
        for contributor_id, (repo_id, login) in enumerate(
            [*pairs, *shared_repo_pairs, (None, "dev0"), (None, "dev0")]
        )
    ]


def _commit(rng: _RandomDataGenerator, commit_id: int) -> dict:
    return {
        "id": commit_id,
        "repo_id": rng.owner(),
        "sha": None if rng.one_in(20) else f"s{commit_id}",
        "author": rng.choice(AUTHORS),
        "commit_date": rng.maybe_time(),
        "message": rng.choice([None, "", "fix"]),
        "collected_at": rng.collected(),
    }


def _make_issue_or_pull(rng: _RandomDataGenerator, record_id: int) -> dict:
    return {
        "id": record_id,
        "repo_id": rng.owner(),
        "status": rng.choice(["open", "closed", "Closed", None]),
        "created_at": rng.maybe_time(),
        "closed_at": rng.maybe_time(),
        "collected_at": rng.collected(),
    }


def _make_catalog(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "repo_id": repo_id,
            "full_name": f"o/r{repo_id % 40}",
            "language": rng.choice(LANGUAGES),
            "stars": rng.count(),
            "indexed_at": days(-age),
        }
        for repo_id in range(260)
        for age in range(rng.randint(1, 3))
    ]


def _make_poll(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "seq": index * 3,
        "repo_id": (
            HOT_REPO_ID if rng.one_in(3) else rng.choice([555, *STORED_IDS[:20]])
        ),
        "collected_at": hours_from_as_of(
            3 * (index - 680 - rng.choice([0, 0, 1, 2, 30]))
        ),
        "stars": rng.count(),
        "forks": rng.count(),
    }


def _make_request(rng: _RandomDataGenerator, request_id: int) -> dict:
    feature_values = [5, -2.5, 1e300, "12", "-1.5e2", rng.randrange(9_000)]
    keys = ("stars", "forks", "contributors", "commit_frequency")
    record = _maybe_corrupt(rng, {key: rng.choice(feature_values) for key in keys}, 4)
    return {
        "request_id": request_id,
        "requested_at": hours_from_as_of(-request_id),
        "body": _make_body(rng, record, 8),
    }


def _make_responses(rng: _RandomDataGenerator) -> list[dict]:
    responses = []
    for requested_id, hour in dict.fromkeys(
        (rng.randrange(30), rng.randint(-1, 4)) for _ in range(130)
    ):
        pages = {
            ("repository", 1): _make_repository_payload(rng, requested_id),
            ("stargazers", 1): [{}],
        }
        for entity in ("contributors", "commits", "pulls", "issues"):
            for page in range(rng.randrange(2), rng.choice([1, 2, 2, 3, 7])):
                page_size = rng.choice([0, 1, 2, 2, 3, 3])
                pages[entity, page] = [
                    _make_list_item(rng, entity) for _ in range(page_size)
                ]
        responses += [
            {
                "full_name": f"o/r{requested_id}",
                "fetched_at": hours_from_as_of(hour),
                "entity": entity,
                "page": page,
                "body": _make_body(rng, payload, 45),
            }
            for (entity, page), payload in pages.items()
            if not rng.one_in(20)
        ]
    return responses


def _make_repository_payload(rng: _RandomDataGenerator, requested_id: int) -> object:
    record = {
        "id": rng.choice(NEW_IDS) if rng.one_in(2) else requested_id,
        "name": f"fetched{rng.randrange(9)}",
        "full_name": rng.choice(["o/r1", *[f"new/r{n}" for n in range(9)]]),
        **{
            f"{n}_count": rng.count()
            for n in ("stargazers", "forks", "watchers", "open_issues")
        },
        "language": rng.choice(LANGUAGES),
        "created_at": _make_timestamp_string(rng),
        "owner": {"id": "nested", "name": 1},
    }
    return _maybe_corrupt(rng, record, 12)


def _make_list_item(rng: _RandomDataGenerator, entity: str) -> object:
    if entity == "contributors":
        record = {
            "login": rng.choice([*LOGINS, "newcomer"]),
            "contributions": rng.count(),
        }
    elif entity == "commits":
        author = {"name": rng.choice(AUTHORS), "date": _make_timestamp_string(rng)}
        details = {
            "author": _maybe_corrupt(rng, author, 40),
            "message": rng.choice([None, ' a "b"\n\\ ', "🐛" * 501]),
        }
        sha = f"s{rng.randrange(860, 1_050)}"
        record = {"sha": sha, "commit": _maybe_corrupt(rng, details, 40)}
    else:
        record = {
            "id": rng.randrange(200, 300),
            "state": rng.choice(["open", "closed", '"pull_request":', None]),
            **{
                name: _make_timestamp_string(rng)
                for name in ("created_at", "closed_at", "merged_at")
            },
            **rng.choice(
                [{}, {}, {"pull_request": None}, {"links": {"pull_request": {}}}]
            ),
        }
    return _maybe_corrupt(rng, record, 60)


def _make_timestamp_string(rng: _RandomDataGenerator) -> str | None:
    if rng.one_in(40):
        return format_api_timestamp(rng.choice([datetime.min, datetime.max]))
    recent = hours_from_as_of(-rng.randrange(240))
    return rng.choice(
        [
            "",
            format_api_timestamp(recent),
            format_api_timestamp(recent),
            format_api_timestamp(rng.maybe_time()),
        ]
    )


def _maybe_corrupt(
    rng: _RandomDataGenerator, record: dict, corrupt_one_in: int
) -> object:
    if not rng.one_in(corrupt_one_in):
        return record
    key = rng.choice(list(record))
    without_key = {name: value for name, value in record.items() if name != key}
    corrupted = record | {key: rng.choice(INVALID_VALUES)}
    return rng.choice(
        [without_key, corrupted, corrupted, rng.choice([None, 5, "text", [record]])]
    )


def _make_body(
    rng: _RandomDataGenerator, payload: object, corrupt_one_in: int
) -> str | None:
    text = json.dumps(payload, ensure_ascii=rng.one_in(2), indent=rng.choice([None, 1]))
    if rng.one_in(corrupt_one_in):
        return rng.choice([*INVALID_BODIES, text[:-1], f"{text}]", f"{text},1"])
    return text
