"""Package recommendations for environments, using collaborative filtering on installed packages.

Counting every package pair in an environment would be quadratic in its size. Instead, weighted
MinHash assigns each environment to a few *cohorts*, each keyed by one of its packages, so similar
environments are clustered together (Das et al., 2007). A cohort has an affinity for packages that
are more common among its members than overall. The total cost is linear in the number of installs.

A package's score is its maximum affinity across the environment's cohorts. The best candidates
that are not yet installed are therefore always near the top of some cohort's ranking, and the
result is identical to scoring every package for every environment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.catalog import get_version_packages
from packhouse.operators.environments import get_environment_packages
from packhouse.operators.feeds import filter_requests_by_op
from packhouse.operators.ordering import (
    top_n_per_key,
    with_global_row_number,
    with_row_number_per_key,
)
from packhouse.operators.sizing import task_count
from packhouse.operators.skew import (
    aggregate_for_skew_join,
    union_by_name,
    aggregate_by_key,
)
from packhouse.registry import Registry
from packhouse.sources.scratch import scratch_table

_ENV_PACKAGE_KEY = ["env_id", "package_id"]

# MinHash signature length. Each hash function assigns an environment to one cohort.
NUM_HASH_FUNCTIONS = 8
# Smoothing pseudo-count that shrinks the affinities of small cohorts towards zero.
_PRIOR_MEMBERS = 5
# Popularity is only a fallback for when the cohorts provide too little signal.
_POPULARITY_WEIGHT = 0.01
# Sequences are generated in chunks of this length to bound row size for large environments.
_RUN_LENGTH = 4096
# Packages per page when joining a cohort's ranking to its members.
_PAGE_SIZE = 32
_READERS_PER_REPLICA = 256


@dataclass(frozen=True)
class CohortModel:
    """A trained cohort-based recommendation model."""

    held: DataFrame  # env_id, package_id
    shares: DataFrame  # package_id, share of all environments
    memberships: DataFrame  # env_id, cohort
    affinities: DataFrame  # cohort, package_id, affinity


def train(registry: Registry, num_hashes: int = NUM_HASH_FUNCTIONS) -> CohortModel:
    """Train the cohort model using only the stored installs."""
    installed = scratch_table(get_environment_packages(registry))
    num_envs = max(1, installed.select("env_id").distinct().count())
    shares = scratch_table(
        aggregate_for_skew_join(
            installed, ["package_id"], f"count(*) / {num_envs} AS share"
        )
    )

    def build_minhash_sql(seed: int) -> str:
        uniform_sql = f"(pmod(xxhash64(package_id, {seed}), 1000000) + 0.5D) / 1000000"
        # Weighted sampling with exponential keys favours rare packages, the most informative ones.
        return f"max_by(package_id, ln({uniform_sql}) / ln(1.001 / share))"

    signature_sql = ", ".join(build_minhash_sql(seed) for seed in range(num_hashes))
    memberships = scratch_table(
        installed.join(shares, "package_id")
        .groupBy("env_id")
        .agg(F.expr(f"array_distinct(array({signature_sql})) AS cohorts"))
        .selectExpr("env_id", "explode(cohorts) AS cohort")
    )
    affinity_sql = (
        f"(count - members * share) / (members + {_PRIOR_MEMBERS}) AS affinity"
    )
    num_partitions = task_count(installed, f"{num_hashes:d}")
    affinities = (
        installed.repartition(num_partitions, "env_id")
        .join(memberships.repartition(num_partitions, "env_id").hint("merge"), "env_id")
        .where("cohort != package_id")
        .groupBy("cohort", "package_id")
        .count()
        .join(
            aggregate_for_skew_join(memberships, ["cohort"], "count(*) AS members"),
            "cohort",
        )
        .join(shares, "package_id")
        .selectExpr("cohort", "package_id", affinity_sql)
        .where("affinity > 0")
    )
    return CohortModel(installed, shares, memberships, scratch_table(affinities))


def recommend(model: CohortModel, top_n: int) -> tuple[DataFrame, DataFrame]:
    """Recommend the ``top_n`` packages that each environment has not installed.

    Returns the model's recommendations and a popularity baseline.
    """
    # With k packages installed, a ranking's first k + ``top_n`` include at least ``top_n`` new ones.
    depths = aggregate_for_skew_join(
        model.held, ["env_id"], f"count(*) + {top_n:d} AS depth"
    )
    popularity_ranking = with_global_row_number(
        model.shares, [F.desc("share"), "package_id"], "place"
    )
    popular_candidates = (
        _explode_positions(depths)
        .join(popularity_ranking, "place")
        .selectExpr(*_ENV_PACKAGE_KEY, "share AS score")
    )
    cohort_rankings = with_row_number_per_key(
        model.affinities, ["cohort"], [F.desc("affinity"), "package_id"], "place"
    )
    members = scratch_table(model.memberships.join(depths, "env_id"))
    num_partitions = task_count(members, "depth")
    cohort_candidates = _fetch_cohort_candidates(
        cohort_rankings, members, num_partitions
    )
    fallback = popular_candidates.selectExpr(
        *_ENV_PACKAGE_KEY, f"{_POPULARITY_WEIGHT}D * score AS affinity"
    )
    scored = (
        union_by_name([cohort_candidates.select(*fallback.columns), fallback])
        .repartition(num_partitions, *_ENV_PACKAGE_KEY)
        .groupBy(*_ENV_PACKAGE_KEY)
        .agg(F.expr("max(affinity) AS score"))
    )

    def select_top_candidates(candidates: DataFrame) -> DataFrame:
        not_installed = candidates.join(model.held, _ENV_PACKAGE_KEY, "left_anti")
        ranked = top_n_per_key(not_installed, "env_id", "score DESC, package_id", top_n)
        return ranked.select("env_id", "rank_no", "package_id", "score")

    return select_top_candidates(scored), select_top_candidates(popular_candidates)


def with_requested_flag(
    registry: Registry, recommended: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add ``requested``: whether the environment later requested any version of the package."""
    requested = (
        filter_requests_by_op(requests, "INSTALL")
        .join(get_version_packages(registry), "version_id")
        .selectExpr(*_ENV_PACKAGE_KEY, "true AS requested")
        .distinct()
    )
    flagged = recommended.join(requested, _ENV_PACKAGE_KEY, "left").fillna(
        False, ["requested"]
    )
    return flagged.select(*recommended.columns, "requested")


def hit_rates(**recommendations_by_name: DataFrame) -> DataFrame:
    """Compute the fraction of each recommender's recommendations that were requested."""
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS recommender",
            "count(*) AS recommended",
            "avg(int(requested)) AS hit_rate",
        )
        for name, df in recommendations_by_name.items()
    )


def _fetch_cohort_candidates(
    rankings: DataFrame, members: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each member to the top ``depth`` packages in its cohort's ranking."""
    page_key = ["cohort", "page"]
    paged_rankings = rankings.selectExpr("*", f"(place - 1) DIV {_PAGE_SIZE} AS page")
    pages = aggregate_by_key(
        paged_rankings,
        page_key,
        "collect_list(struct(place, package_id, affinity)) AS entries",
    )
    member_pages = members.selectExpr(
        "*", f"explode(sequence(0, (depth - 1) DIV {_PAGE_SIZE})) AS page"
    )
    # Salt the join to avoid skew, spreading a large cohort's members across page replicas.
    replica_counts = aggregate_for_skew_join(
        member_pages, page_key, f"ceil(count(*) / {_READERS_PER_REPLICA}) AS copies"
    )
    salted_members = member_pages.join(replica_counts, page_key).selectExpr(
        "*", "1 + pmod(xxhash64(env_id), copies) AS copy"
    )
    replicated_pages = pages.join(replica_counts, page_key).selectExpr(
        "*", "explode(sequence(1, copies)) AS copy"
    )
    salted_key = [*page_key, "copy"]
    return (
        salted_members.repartition(num_partitions, *salted_key)
        .join(
            replicated_pages.repartition(num_partitions, *salted_key).hint("merge"),
            salted_key,
        )
        .selectExpr("env_id", "depth", "inline(entries)")
        .where("place <= depth")
    )


def _explode_positions(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``place`` from 1 to its ``depth``."""
    chunks = df.selectExpr("*", f"explode(sequence(1, depth, {_RUN_LENGTH})) AS start")
    end_sql = f"least(start + {_RUN_LENGTH - 1}, depth)"
    return chunks.selectExpr("*", f"explode(sequence(start, {end_sql})) AS place")
