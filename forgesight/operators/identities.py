"""Identity resolution from free-text commit author names to logins.

The productivity score credits a commit only when its author exactly matches a login. These
operators report what that rule misses, and recover the matches that the evidence supports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.functions.names import folded_name, is_bot, loose_name
from forgesight.operators import summaries
from forgesight.operators.joins import salted_join, union_all
from forgesight.operators.similarity import similar_sets
from forgesight.sources.scratch import Scratch

# Default author names set by tools. Each is shared by many people.
GENERIC_AUTHORS = (
    "",
    "admin",
    "build user",
    "root",
    "ubuntu",
    "unknown",
    "user",
    "your name",
)
# Minimum repository overlap and similarity for a login to be a candidate match for a name.
MIN_SHARED_REPOSITORIES = 2
MIN_REPOSITORY_SIMILARITY = 0.35
# Minimum share of a repository's unmatched activity for a name or login to be dominant.
DOMINANT_SHARE_THRESHOLD = 0.7
# A single commit often comes from a one-off author who is not among the listed contributors.
MIN_DOMINANT_COMMITS = 2
# Contributions cover a login's whole history, but only the latest commits are stored. Each stored
# commit therefore offsets this many contributions, and ratios outside this range rule out a match.
CONTRIBUTIONS_PER_COMMIT = 2
PLAUSIBLE_CONTRIBUTIONS_PER_COMMIT = (0.1, 200)


def author_login_matches(commits: DataFrame, contributors: DataFrame) -> DataFrame:
    """Return each author's commit count and login match type: 'exact', 'loose' or 'none'.

    A loose match ignores surrounding spaces and ASCII case, and picks the login that sorts first.
    """
    logins = contributors.select("username").distinct()
    exact = logins.select(
        F.col("username").alias("author"), F.col("username").alias("exact")
    )
    loose = logins.groupBy(loose_name(F.col("username")).alias("key")).agg(
        F.min("username").alias("loose")
    )
    match_kind = F.coalesce(
        *[F.when(F.col(name).isNotNull(), name) for name in ("exact", "loose")],
        F.lit("none"),
    )
    return (
        summaries.author_commit_counts(commits)
        .join(exact, "author", "left")
        .join(loose, loose_name(F.col("author")) == F.col("key"), "left")
        .select(
            "author",
            "commit_count",
            match_kind.alias("match_kind"),
            F.coalesce("exact", "loose").alias("username"),
        )
    )


def resolve_author_identities(
    commits: DataFrame, contributors: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per author with its `commit_count`, `person`, `username` and `evidence`.

    Spellings that differ only in case, accents, Unicode form or separators are treated as one
    name. The `evidence` values, strongest first, are:

    * `exact`: the author exactly matches a login.
    * `generic`: a default name such as root, which identifies no one; `person` is null.
    * `spelling`: the normalized name matches exactly one login.
    * `shared_repositories`: the name and one login are active in largely the same repositories.
    * `elimination`: the name accounts for most of a repository's unattributed commits, and the
      login for most of its contributions that have no matching commits.
    * `none`: `username` is null, and `person` is the name's most frequent spelling.

    Any number of names can resolve to the same login, as long as it still has contributions that
    its matched commits do not account for.
    """
    activity, logins = scratch.save_all(
        [
            commits.groupBy("author", "repo_id").agg(
                F.count("*").alias("commit_count")
            ),
            contributors.select(F.col("username").alias("login")).distinct(),
        ]
    )
    totals = activity.groupBy("author").agg(F.sum("commit_count").alias("commit_count"))
    normalized = scratch.save(totals.withColumn("key", folded_name(F.col("author"))))
    authors = scratch.save(_match_by_spelling(normalized, logins))
    unmatched = scratch.save(_unmatched_activity(activity, authors, contributors))
    inferred = _infer_logins(unmatched, scratch)

    username = F.coalesce("username", "login")
    evidence = F.coalesce("evidence", "inference", F.lit("none"))
    return authors.join(inferred, "name", "left").select(
        "author",
        "commit_count",
        F.when(evidence != "generic", F.coalesce(username, F.trim("name"))).alias(
            "person"
        ),
        username.alias("username"),
        evidence.alias("evidence"),
    )


def resolved_contributor_scores(
    identities: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Compute `contributor_scores` using all commits attributed by `resolve_author_identities`."""
    commit_counts = identities.groupBy(F.col("username").alias("author")).agg(
        F.sum("commit_count").alias("commit_count")
    )
    return summaries.scores_from_summaries(
        summaries.contributor_rankings(contributors), commit_counts
    )


def _match_by_spelling(authors: DataFrame, logins: DataFrame) -> DataFrame:
    """Match authors to logins by exact or normalized name; `name` is the most frequent spelling."""
    author = F.col("author")
    spellings = (
        union_all([authors, logins.withColumn("key", folded_name(F.col("login")))])
        .groupBy("key")
        .agg(
            F.min_by(
                author,
                F.when(author.isNotNull(), F.struct(-F.col("commit_count"), author)),
            ).alias("name"),
            F.when(F.count("login") == 1, F.min("login")).alias("alike"),
        )
    )
    generic_keys = [folded_name(F.lit(name)) for name in GENERIC_AUTHORS]
    is_generic = author.isNull() | F.col("key").isin(generic_keys)
    evidence = (
        F.when(F.col("login").isNotNull(), "exact")
        .when(is_generic, "generic")
        .when(F.col("alike").isNotNull(), "spelling")
    )
    return (
        authors.join(logins, author == F.col("login"), "left")
        .join(spellings, "key", "left")
        .select(
            "author",
            "commit_count",
            "name",
            F.coalesce("login", F.when(~is_generic, F.col("alike"))).alias("username"),
            evidence.alias("evidence"),
        )
    )


def _unmatched_activity(
    activity: DataFrame, authors: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Count commits with no matched login and contributions with no commits, per repository."""
    named_authors = authors.filter(~F.col("evidence").eqNullSafe("generic")).select(
        "author", F.col("name").alias("label"), F.col("username").alias("login")
    )
    by_name = salted_join(activity, named_authors, "author").select(
        "repo_id",
        F.lit(False).alias("is_login"),
        "label",
        "login",
        F.col("commit_count").alias("amount"),
    )
    contributions = F.greatest("contributions", F.lit(1))
    by_login = contributors.filter(~is_bot(F.col("username"))).select(
        "repo_id",
        F.lit(True).alias("is_login"),
        F.col("username").alias("label"),
        contributions.alias("amount"),
        contributions.alias("contributions"),
    )
    return _subtract_matched_commits(
        union_all([by_name, by_login]).filter(F.col("repo_id").isNotNull())
    )


def _subtract_matched_commits(activity: DataFrame) -> DataFrame:
    """Offset each login's contributions by its matched commits and return the remaining activity."""
    is_matched = F.col("login").isNotNull()
    amount = F.col("amount") * F.when(is_matched, -CONTRIBUTIONS_PER_COMMIT).otherwise(
        1
    )
    return (
        activity.groupBy(
            "repo_id",
            (F.col("is_login") | is_matched).alias("is_login"),
            F.coalesce("login", "label").alias("label"),
        )
        .agg(
            F.sum(amount).alias("amount"), F.sum("contributions").alias("contributions")
        )
        .filter(F.col("amount") > 0)
    )


def _infer_logins(unmatched: DataFrame, scratch: Scratch) -> DataFrame:
    """Infer at most one `login` per `name`, recording the matching rule in `inference`.

    Each match can make another pair dominant, so elimination repeats until it finds no new matches.
    """

    def resolve_matches(candidates: DataFrame, inference: str) -> DataFrame:
        return scratch.save(
            _select_majority_matches(candidates).withColumn(
                "inference", F.lit(inference)
            )
        )

    passes = [
        resolve_matches(
            _match_by_repository_overlap(unmatched, scratch), "shared_repositories"
        )
    ]
    while len(passes) == 1 or not passes[-1].isEmpty():
        matches = (
            passes[-1]
            .select(F.lit(False), "name", "login")
            .toDF("is_login", "label", "login")
        )
        joined = salted_join(unmatched, matches, ["is_login", "label"], "left")
        unmatched = scratch.save(_subtract_matched_commits(joined))
        passes.append(
            resolve_matches(_match_by_dominant_contributor(unmatched), "elimination")
        )
    return union_all(passes)


def _is_plausible_ratio(commits_col: str, contributions_col: str) -> Column:
    return (F.col(contributions_col) / F.col(commits_col)).between(
        *PLAUSIBLE_CONTRIBUTIONS_PER_COMMIT
    )


def _match_by_repository_overlap(unmatched: DataFrame, scratch: Scratch) -> DataFrame:
    repo_memberships = unmatched.select(
        F.struct("is_login", "label").alias("owner"), F.col("repo_id").alias("element")
    )
    pairs = similar_sets(
        repo_memberships,
        scratch,
        MIN_REPOSITORY_SIMILARITY,
        MIN_SHARED_REPOSITORIES,
        side=F.col("owner.is_login"),
    )
    totals = unmatched.groupBy(F.struct("is_login", "label")).agg(
        F.sum(F.coalesce("contributions", "amount"))
    )
    pairs_with_totals = pairs.join(totals.toDF("owner_a", "commits"), "owner_a").join(
        totals.toDF("owner_b", "contributions"), "owner_b"
    )
    return pairs_with_totals.filter(
        _is_plausible_ratio("commits", "contributions")
    ).select(
        F.col("owner_a.label").alias("name"),
        F.col("owner_b.label").alias("login"),
        (F.col("shared") * F.col("similarity")).alias("strength"),
    )


def _match_by_dominant_contributor(unmatched: DataFrame) -> DataFrame:
    def find_dominant(condition: Column, min_amount: int) -> Column:
        amount = F.when(condition, F.col("amount"))
        is_dominant = F.max(amount) >= F.greatest(
            DOMINANT_SHARE_THRESHOLD * F.sum(amount), F.lit(min_amount)
        )
        return F.when(
            is_dominant, F.max_by(F.struct("label", "amount", "contributions"), amount)
        )

    name = find_dominant(~F.col("is_login"), MIN_DOMINANT_COMMITS)
    login = find_dominant(F.col("is_login"), 1)
    return (
        unmatched.groupBy("repo_id")
        .agg(name.alias("name"), login.alias("login"))
        .filter(_is_plausible_ratio("name.amount", "login.contributions"))
        .select("name.label", "login.label", F.lit(1))
        .toDF("name", "login", "strength")
    )


def _select_majority_matches(candidates: DataFrame) -> DataFrame:
    """For each name, select the login with more than half of the total match strength, if any."""
    exact_strength = F.col("strength").cast("decimal(18, 6)")
    pairs = candidates.groupBy("name", "login").agg(
        F.sum(exact_strength).alias("strength")
    )
    best_login = F.when(
        2 * F.max("strength") > F.sum("strength"), F.max_by("login", "strength")
    )
    return pairs.groupBy("name").agg(best_login.alias("login")).dropna()
