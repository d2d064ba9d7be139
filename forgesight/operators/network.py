"""Contributor-repository graph analytics: related repositories, communities and influence.

The graph is kept as a bipartite edge list. Projecting it onto repositories would produce a
quadratic number of edges for a prolific contributor or a large team.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.functions.names import is_bot
from forgesight.operators.joins import find_hot_keys, salted_join
from forgesight.operators.reports import human_contributions
from forgesight.operators.similarity import similar_sets
from forgesight.sources.scratch import Scratch


def related_repositories(
    contributors: DataFrame,
    scratch: Scratch,
    min_similarity: float = 0.25,
    min_shared: int = 2,
) -> DataFrame:
    """Find repository pairs whose non-bot contributors meet the overlap and Jaccard thresholds."""
    memberships = _memberships(contributors).toDF("owner", "element")
    pairs = similar_sets(memberships, scratch, min_similarity, min_shared)
    return pairs.toDF("repo_a", "repo_b", "shared_people", "similarity")


def repo_communities(
    repositories: DataFrame, contributors: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the community id and size for each repository.

    A community is a connected component of repositories linked by shared contributors, and is
    identified by its smallest repository id.
    """
    repo_ids = repositories.select(F.col("id").alias("repo_id"))
    members = scratch.save(
        salted_join(_memberships(contributors), repo_ids, "repo_id", "left_semi")
    )
    min_repo_per_user = members.groupBy("username").agg(F.min("repo_id").alias("home"))
    edges = salted_join(members, min_repo_per_user, "username").select(
        "repo_id", "home"
    )

    labels = connected_components(repo_ids.toDF("node"), edges.toDF("a", "b"), scratch)
    communities = labels.groupBy("component").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return salted_join(labels, communities, "component").select(
        F.col("node").alias("repo_id"), "community_id", "community_size"
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Label each `node` with its `component`, a representative node reachable over edges (a, b).

    Each iteration contracts the graph by merging every node into its minimum-hash neighbour
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph
    shrinks by a constant factor per iteration, even if it is one long path.
    """
    mappings = [nodes.withColumn("component", F.col("node"))]
    edges = scratch.save(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = scratch.save(_label_by_min_hash(edges, salt=len(mappings)))
        mappings.append(mapping)
        edges = scratch.save(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = scratch.save(_relabel_nodes(mapping, "component", labels))
    return labels


def contributor_influence(
    contributors: DataFrame,
    scratch: Scratch,
    reset_prob: float = 0.15,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute each contributor's PageRank, scaled to a mean of 1 and accurate to `tolerance`.

    The random walk moves from a contributor to one of their repositories and then to one of its
    contributors, both weighted by contributions. With probability `reset_prob` it restarts at a
    random contributor instead.
    """
    edges = scratch.save(_with_contribution_shares(human_contributions(contributors)))
    visits = _repository_visits(edges, scratch, reset_prob, tolerance)
    influence = reset_prob + (1 - reset_prob) * F.sum(F.col("visits") * F.col("inward"))
    return (
        salted_join(edges, visits, "repo_id")
        .groupBy("username")
        .agg(F.count("*").alias("repo_count"), influence.alias("influence"))
    )


def _memberships(contributors: DataFrame) -> DataFrame:
    is_human_member = F.col("repo_id").isNotNull() & ~is_bot(F.col("username"))
    return contributors.filter(is_human_member).select("repo_id", "username")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _label_by_min_hash(edges: DataFrame, salt: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(salt), column).alias("hash"), F.col(column).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_node("a"), hash_node("b")).alias("lot"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("lot.node", "lot.hash").alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `component` from `labels`, keeping unmatched nodes."""
    mapping = labels.select("node", "component").toDF(column, "new")
    joined = salted_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(df.columns)


def _with_contribution_shares(df: DataFrame) -> DataFrame:
    """Convert contributions to shares of the user (`outward`) and repository (`inward`) totals."""
    shares = df
    for key, share_col in (("username", "outward"), ("repo_id", "inward")):
        totals = df.groupBy(key).agg(F.sum("contributions").alias(share_col))
        shares = salted_join(shares, totals, key).withColumn(
            share_col, F.col("contributions") / F.col(share_col)
        )
    return shares.drop("contributions")


def _repository_visits(
    edges: DataFrame, scratch: Scratch, reset_prob: float, tolerance: float
) -> DataFrame:
    """Compute the random walk's visit frequency for each repository, as `visits`.

    Most contributors have a single repository and act as self-loops. They are pre-aggregated into
    its `loyal` weight, so each iteration joins only multi-repository contributors. Iteration stops
    when no residual exceeds `tolerance` times the repository's reset mass (`from_jumps`), which
    bounds the relative error of every row.
    """
    is_single_repo = F.col("outward") == 1
    initial_state = edges.groupBy("repo_id").agg(
        F.sum(F.when(is_single_repo, F.col("inward")).otherwise(0)).alias("loyal"),
        (reset_prob * F.sum("outward")).alias("from_jumps"),
        F.sum("outward").alias("estimate"),
        F.lit(0.0).alias("correction"),
    )
    state, multi_repo_edges = scratch.save_all(
        [initial_state, edges.filter(~is_single_repo)]
    )
    hot_keys = scratch.save_all(
        [
            find_hot_keys(multi_repo_edges, ["repo_id"]),
            find_hot_keys(multi_repo_edges, ["username"]),
        ]
    )

    estimate = F.col("estimate")
    incoming_visits = estimate * F.col("loyal") + F.coalesce("bridged", F.lit(0))
    visits = F.col("from_jumps") + (1 - reset_prob) * incoming_visits
    residual = visits - estimate
    result_cols = {
        "visits": visits,
        "is_open": F.abs(residual) > tolerance * F.col("from_jumps"),
    }
    for momentum, step_size in _chebyshev_weights(reset_prob):
        correction = momentum * F.col("correction") + step_size * residual
        state = scratch.save(
            state.join(
                _propagate_visits(multi_repo_edges, state, *hot_keys), "repo_id", "left"
            )
            .withColumns(
                {
                    **result_cols,
                    "estimate": estimate + correction,
                    "correction": correction,
                }
            )
            .drop("bridged")
        )
        if state.filter("is_open").isEmpty():
            break
    return state.select("repo_id", "visits")


def _propagate_visits(
    edges: DataFrame, repos: DataFrame, hot_repos: DataFrame, hot_users: DataFrame
) -> DataFrame:
    """Propagate each repository's `estimate` one step through multi-repository contributors."""
    user_visits = (
        salted_join(
            edges, repos.select("repo_id", "estimate"), "repo_id", hot=hot_repos
        )
        .groupBy("username")
        .agg(F.sum(F.col("estimate") * F.col("inward")).alias("received"))
    )
    return (
        salted_join(edges, user_visits, "username", hot=hot_users)
        .groupBy("repo_id")
        .agg(F.sum(F.col("received") * F.col("outward")).alias("bridged"))
    )


def _chebyshev_weights(reset_prob: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's weights for the previous correction and the current residual.

    The walk is reversible and takes two half-steps, so the eigenvalues of its linear system lie
    between `reset_prob` and 1. Chebyshev iteration uses these bounds to converge in about a fifth
    as many steps as power iteration.
    """
    centre = (1 + reset_prob) / 2
    radius = (1 - reset_prob) / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        step_size = 2 / (2 * centre - radius * ratio)
        previous_ratio = ratio
        ratio = step_size * radius / 2
        yield previous_ratio * ratio, step_size
