"""Test similarity, communities, influence and identities against brute force and ground truth."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgesight.operators import identities, network
from forgesight.operators.similarity import similar_sets
from forgesight.queries import reports
from forgesight.queries.reports_sql import MEMBERSHIPS
from forgesight.queries.summaries_sql import AUTHOR_COMMIT_COUNTS
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_df,
    collect_rows,
    run_sql,
    values,
)


@pytest.mark.parametrize(
    ("least_share", "least_count"), [(0.25, 2), (0.5, 1), (1.0, 3)]
)
def test_similar_sets_match_brute_force(spark, scratch, least_share, least_count):
    rng = Random(3)
    weights = [1 / (1 + element) for element in range(40)]
    sample_sizes = rng.choices([1, 3, 5, 30], k=150)
    sets = [set(rng.choices(range(40), weights, k=size)) for size in sample_sizes]
    sets += sets[:10]
    expected = [
        {
            "owner_a": a,
            "owner_b": b,
            "shared": len(x & y),
            "similarity": len(x & y) / len(x | y),
        }
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= max(least_count, least_share * len(x | y))
    ]
    members = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    members_df = spark.createDataFrame(members + members[:20], "owner int, element int")
    assert expected
    assert_same_rows(
        similar_sets(members_df, scratch, least_share, least_count), expected
    )


def test_high_degree_contributors_do_not_cause_pair_explosion(spark, scratch):
    repo_usernames = [
        F.format_string(f"own{n}-%d", F.greatest("repo_id", F.lit(1))) for n in range(4)
    ]
    username_col = F.explode(F.array(F.lit("ann"), F.lit("bob"), *repo_usernames))
    contributors_df = (
        spark.range(60_000).toDF("repo_id").withColumn("username", username_col)
    )
    related_df = network.related_repositories(contributors_df, scratch)
    assert values(related_df, "repo_a", "repo_b", "shared_people", "similarity") == [
        (0, 1, 6, 1)
    ]


def test_connected_components_converge_on_long_paths(spark, scratch):
    nodes_df = spark.range(1_001).toDF("node")
    edges_df = spark.range(998).select(
        F.col("id").alias("a"), (F.col("id") + 2).alias("b")
    )
    labelled_df = network.connected_components(nodes_df, edges_df, scratch)
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == [
        list(range(0, 1_000, 2)),
        list(range(1, 1_000, 2)),
        [1_000],
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_influence_is_within_one_percent_of_exact_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    memberships_pdf = run_sql(
        data_dir, f"{MEMBERSHIPS} AND contributions > 0"
    ).to_pandas()
    weights_pdf = memberships_pdf.pivot(
        index="username", columns="repo_id", values="contributions"
    ).fillna(0)
    weights = weights_pdf.to_numpy(float)
    transition = (weights / weights.sum(1, keepdims=True)) @ (
        weights / weights.sum(0)
    ).T
    exact = np.linalg.solve(
        np.eye(len(weights_pdf)) - 0.85 * transition.T, np.full(len(weights_pdf), 0.15)
    )

    result = index_by_key(reports.contributor_influence(spark, data_dir), "username")
    assert result.keys() == set(weights_pdf.index)
    repo_counts = (weights > 0).sum(1)
    for username, influence, repo_count in zip(
        weights_pdf.index, exact, repo_counts, strict=True
    ):
        assert result[username]["repo_count"] == repo_count
        assert result[username]["influence"] == pytest.approx(influence, rel=0.01)


def test_each_evidence_type_resolves_author_to_login(spark, scratch):
    # All names and logins are fictional.
    logins = {1: "ann-lee kq", 2: "kq", 3: "solo ci[bot]", 4: "p q", 5: "Al al"}
    authors = {
        1: ["ann-lee", "Ánn Lee ", "Kim Quill", "root", None],
        2: ["kim quill", "Kim Quill"],
        3: ["Sam Olo", "Sam Olo", "Sam Olo", "root"],
        4: ["Pat One", "Quinn Two"],
        5: ["AL"],
    }
    contributors = [
        {"repo_id": n, "username": login} for n in logins for login in logins[n].split()
    ]
    commits = [{"repo_id": n, "author": name} for n in authors for name in authors[n]]
    contributors_df = create_df(spark, "contributors", contributors).fillna(
        2, ["contributions"]
    )
    commits_df = create_df(spark, "commits", commits)
    resolved_df = identities.resolve_author_identities(
        commits_df, contributors_df, scratch
    )
    assert values(resolved_df, "author", "person", "username", "evidence") == [
        (None, None, None, "generic"),
        ("AL", "AL", None, "none"),
        ("Kim Quill", "kq", "kq", "shared_repositories"),
        ("Pat One", "Pat One", None, "none"),
        ("Quinn Two", "Quinn Two", None, "none"),
        ("Sam Olo", "solo", "solo", "elimination"),
        ("ann-lee", "ann-lee", "ann-lee", "exact"),
        ("kim quill", "kq", "kq", "shared_repositories"),
        ("root", None, None, "generic"),
        ("Ánn Lee ", "ann-lee", "ann-lee", "spelling"),
    ]
    scores_df = identities.resolved_contributor_scores(resolved_df, contributors_df)
    author_scores = values(scores_df.where("commit_count > 0"), "username", "score")
    assert author_scores == [("ann-lee", 2), ("kq", 3.5), ("solo", 2.5)]


def test_resolves_all_aliases_without_matching_unrelated_login(spark, scratch):
    # All names and logins are fictional.
    contributors = [(n, "kq", 50) for n in (1, 2, 3, 4)] + [
        (n, "lurker", 1) for n in (1, 2, 3, 5, 6)
    ]
    commits = [(n, "Kim Quill") for n in (1, 2, 3)] + [
        (4, "Night Owl"),
        (5, "Guest"),
        (6, "Guest"),
    ]
    contributors_df = spark.createDataFrame(
        contributors, "repo_id long, username string, contributions int"
    )
    commits_df = spark.createDataFrame(
        [(1, "kq"), *commits * 50], "repo_id long, author string"
    )
    resolved_df = identities.resolve_author_identities(
        commits_df, contributors_df, scratch
    )
    assert values(resolved_df, "author", "commit_count", "username") == [
        ("Guest", 100, None),
        ("Kim Quill", 150, "kq"),
        ("Night Owl", 50, "kq"),
        ("kq", 1, "kq"),
    ]


def test_elimination_iterates_until_convergence(spark, scratch):
    # All names and logins are fictional.
    contributors = [(1, f"login{n}", 2 * 4**n) for n in range(5)]
    commits = [(1, f"Person {n}") for n in range(5) for _ in range(2 * 4**n)]
    contributors_df = spark.createDataFrame(
        contributors, "repo_id long, username string, contributions int"
    )
    commits_df = spark.createDataFrame(commits, "repo_id long, author string")
    resolved_df = identities.resolve_author_identities(
        commits_df, contributors_df, scratch
    )
    expected = [(f"Person {n}", f"login{n}") for n in range(5)]
    assert values(resolved_df, "author", "username") == expected


@pytest.mark.parametrize(
    ("shown_fifths", "precision", "recall"), [(0, 0.9, 0.45), (1, 0.8, 0.35)]
)
def test_masked_login_resolution_meets_precision_and_recall(
    spark, scratch, sample_dir, shown_fifths, precision, recall
):
    contributors = collect_rows(run_sql(sample_dir, "FROM contributors"))
    commits = collect_rows(run_sql(sample_dir, "FROM commits"))
    logins = sorted(
        {row["username"] for row in contributors if "[bot]" not in row["username"]}
    )
    login_by_alias = {f"Hidden {i}": login for i, login in enumerate(logins[::4])}
    alias_by_login = {login.lower(): alias for alias, login in login_by_alias.items()}
    for row in (row for i, row in enumerate(commits) if i % 5 >= shown_fifths):
        row["author"] = alias_by_login.get(
            (row["author"] or "").strip().lower(), row["author"]
        )

    resolved_df = identities.resolve_author_identities(
        create_df(spark, "commits", commits),
        create_df(spark, "contributors", contributors),
        scratch,
    )
    masked = [
        row for row in collect_rows(resolved_df) if row["author"] in login_by_alias
    ]
    matched = [row for row in masked if row["username"]]
    correct = [
        row for row in matched if row["username"] == login_by_alias[row["author"]]
    ]
    assert len(correct) >= precision * len(matched)
    assert sum(values(correct, "commit_count")) >= recall * sum(
        values(masked, "commit_count")
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_resolution_preserves_commits_and_never_lowers_login_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected_counts = run_sql(data_dir, AUTHOR_COMMIT_COUNTS)
    resolved_df = reports.resolve_author_identities(spark, data_dir)
    assert_same_rows(resolved_df.select("author", "commit_count"), expected_counts)

    counts_by_author = dict(values(expected_counts, "author", "commit_count"))
    for row in collect_rows(reports.resolved_contributor_scores(spark, data_dir)):
        assert row["commit_count"] >= counts_by_author.get(row["username"], 0)
