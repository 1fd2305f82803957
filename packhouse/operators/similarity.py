"""Find similar environments and packages that are frequently installed together.

An environment's installs are never collected into a single row, so environments can be any size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.closure import build_package_edges
from packhouse.operators.environments import get_environment_packages
from packhouse.operators.ordering import with_row_number_per_key
from packhouse.operators.sizing import task_count
from packhouse.operators.skew import aggregate_for_skew_join
from packhouse.registry import Registry
from packhouse.schema import INSTALLS
from packhouse.sources.scratch import checkpoint, scratch_table

_FINGERPRINT_COLUMNS = ["installs", "hash_1", "hash_2"]
# Word indexes of the parity bitmap that prunes most dissimilar pairs before the exact comparison.
_BITMAP_WORDS = range(4)
# At 2^10 packages or more, generating an environment's pairs costs more than any check to avoid it.
_HUGE_CLASS = 10


def identical_environments(registry: Registry) -> DataFrame:
    """Group environments with exactly the same installed versions under their smallest id.

    Groups are matched by fingerprint and then verified against the individual installs.
    """
    fingerprints = _fingerprints(registry)
    groups = aggregate_for_skew_join(
        fingerprints,
        _FINGERPRINT_COLUMNS,
        "min(env_id) AS group_id",
        "count(*) AS group_size",
    )
    duplicates = fingerprints.join(groups.where("group_size > 1"), _FINGERPRINT_COLUMNS)
    grouped = checkpoint(
        duplicates.select("env_id", "group_id", "group_size", "installs")
    )
    installs = registry.installs.select(*INSTALLS.key)
    unmatched_installs = (
        grouped.where("env_id != group_id")
        .join(installs, "env_id")
        .join(
            installs.toDF("group_id", "version_id"),
            ["group_id", "version_id"],
            "left_anti",
        )
    )
    if not unmatched_installs.isEmpty():
        raise RuntimeError(
            "environments with different contents have the same fingerprint"
        )
    return grouped


def similar_environments(registry: Registry, min_similarity: float) -> DataFrame:
    """Return all environment pairs with a Jaccard similarity of at least ``min_similarity``.

    Identical environments are deduplicated to their smallest id. With versions ordered rarest
    first, two similar sets must have overlapping prefixes (Xiao et al., PPJoin, 2008). Only the
    prefixes are joined, so very common versions produce no candidates. No pair is missed.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    numerator, denominator = _to_fraction(min_similarity)
    distinct_envs = aggregate_for_skew_join(
        _fingerprints(registry), _FINGERPRINT_COLUMNS, "min(env_id) AS env_id"
    )
    installs = scratch_table(
        registry.installs.join(distinct_envs, "env_id").select(*INSTALLS.key)
    )
    prefixes = checkpoint(
        _rank_versions_by_rarity(installs)
        .join(_build_bitmap_signatures(installs), "env_id")
        .selectExpr("*", "size - place + 1 AS remaining")
        .where(f"remaining * {denominator} >= size * {numerator}")
        .select("version_id", "env_id", "size", "remaining", "bitmap")
    )
    smaller, larger = (
        prefixes.toDF(
            "version_id", *(f"{column}_{side}" for column in prefixes.columns[1:])
        )
        for side in "ab"
    )

    def meets_threshold(overlap: str, total_size: str = "size_a + size_b") -> str:
        return (
            f"({overlap}) * {numerator + denominator} >= ({total_size}) * {numerator}"
        )

    # Each bit that differs between the bitmaps implies a version present on only one side.
    hamming_distance = " + ".join(
        f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])" for word in _BITMAP_WORDS
    )
    pair_columns = ["env_id_a", "env_id_b", "size_a", "size_b"]
    candidates = (
        smaller.where(meets_threshold("remaining_a", total_size="2 * size_a"))
        .join(larger, "version_id")
        .where("size_a < size_b OR (size_a = size_b AND env_id_a < env_id_b)")
        .where(
            meets_threshold(
                f"least(remaining_a, remaining_b, (size_a + size_b - ({hamming_distance})) DIV 2)"
            )
        )
        .select(*pair_columns)
        .distinct()
    )
    return (
        candidates.join(installs.toDF("env_id_a", "version_id"), "env_id_a")
        .join(installs.toDF("env_id_b", "version_id"), ["env_id_b", "version_id"])
        .groupBy(*pair_columns)
        .agg(F.expr("count(*) AS shared"))
        .where(meets_threshold("shared"))
        .selectExpr(
            "least(env_id_a, env_id_b) AS env_id_1",
            "greatest(env_id_a, env_id_b) AS env_id_2",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def co_install_rules(
    registry: Registry, min_together: int, min_confidence: float, min_lift: float
) -> DataFrame:
    """Mine association rules for ordered package pairs, flagging ``declared`` dependencies.

    Counts are exact, but most pairs in an environment are never generated. Packages that are too
    rare, or too common to reach the minimum lift, are pruned. Each remaining package generates
    candidate pairs only from its smaller environments: skipping fewer environments than a rule's
    required support cannot lose a pair. The large environments are then checked only for those few
    candidates.
    """
    env_packages = scratch_table(get_environment_packages(registry))
    env_sizes = aggregate_for_skew_join(
        env_packages, ["env_id"], "int(log2(count(*))) AS size_class"
    )
    env_count = env_sizes.count()
    (confidence_num, confidence_den), (lift_num, lift_den) = _to_fraction(
        min_confidence
    ), _to_fraction(min_lift)
    min_support_expr = f"greatest({min_together:d}, (holders * {confidence_num} + {confidence_den - 1}) DIV {confidence_den}) AS needed"
    eligible = (
        aggregate_for_skew_join(env_packages, ["package_id"], "count(*) AS holders")
        .where(
            f"holders >= {min_together:d} AND holders * {lift_num} <= {env_count * lift_den}"
        )
        .selectExpr("*", min_support_expr)
    )
    eligible_env_packages = checkpoint(
        env_packages.join(eligible, "package_id").join(env_sizes, "env_id")
    )
    rule_key = ["package_id", "with_package_id"]
    return (
        _find_frequent_pairs(eligible_env_packages)
        .where(
            f"together * {env_count * lift_den}BD >= holders * {lift_num}BD * with_holders"
        )
        .join(
            build_package_edges(registry)
            .toDF(*rule_key)
            .selectExpr("*", "true AS declared"),
            rule_key,
            "left",
        )
        .selectExpr(
            *rule_key,
            "together",
            "together / holders AS confidence",
            f"together * {env_count}D / (double(holders) * with_holders) AS lift",
            "nvl(declared, false) AS declared",
        )
    )


def _find_frequent_pairs(env_packages: DataFrame) -> DataFrame:
    """Find the package pairs whose co-occurrence count ``together`` is at least ``needed``."""
    # This window holds at most one row per package for each power of two.
    size_desc_window = "PARTITION BY package_id ORDER BY size_class DESC"
    cutoffs = aggregate_for_skew_join(
        env_packages.groupBy("package_id", "needed", "size_class")
        .count()
        .selectExpr("*", f"sum(count) OVER ({size_desc_window}) AS this_large")
        .where("this_large < needed")
        # Requiring a quarter of the support from the first pass limits spurious candidates.
        .where(f"4 * this_large <= 3 * needed OR size_class >= {_HUGE_CLASS}"),
        ["package_id"],
        "min(size_class) AS deferred_from",
        "max(this_large) AS deferred",
    )
    antecedents = env_packages.join(
        scratch_table(cutoffs), "package_id", "left"
    ).fillna(0, ["deferred"])
    is_deferred = "nvl(size_class >= deferred_from, false)"
    consequents = env_packages.selectExpr(
        "env_id", "package_id AS with_package_id", "holders AS with_holders"
    )
    pair_columns = [
        "package_id",
        "with_package_id",
        "holders",
        "with_holders",
        "needed",
    ]
    pairs_per_env = aggregate_for_skew_join(
        antecedents, ["env_id"], f"count_if(NOT {is_deferred}) * count(*) AS pairs"
    )
    num_partitions = task_count(pairs_per_env, "pairs")
    candidates = checkpoint(
        antecedents.where(f"NOT {is_deferred}")
        .repartition(num_partitions, "env_id")
        .join(consequents.repartition(num_partitions, "env_id").hint("merge"), "env_id")
        .where("package_id != with_package_id AND with_holders >= needed")
        .groupBy(*pair_columns, "deferred")
        .count()
        .where("count + deferred >= needed")
        .drop("deferred")
    )
    deferred_matches = (
        antecedents.where(is_deferred)
        .select("env_id", "package_id")
        .join(candidates, "package_id")
        .join(consequents, ["env_id", "with_package_id"], "left_semi")
        .selectExpr(*pair_columns, "1L AS count")
    )
    pair_counts = (
        candidates.unionByName(deferred_matches)
        .groupBy(*pair_columns)
        .agg(F.expr("sum(count) AS together"))
    )
    return pair_counts.where("together >= needed")


def _fingerprints(registry: Registry) -> DataFrame:
    """Return each environment's install count and an order-independent 128-bit content hash."""
    return registry.installs.groupBy("env_id").agg(
        F.expr("count(*) AS installs"),
        F.expr("bit_xor(xxhash64(version_id, 1)) AS hash_1"),
        F.expr("bit_xor(xxhash64(version_id, 2)) AS hash_2"),
    )


def _rank_versions_by_rarity(installs: DataFrame) -> DataFrame:
    """Rank each environment's versions rarest first as ``place``, then drop those unique to it."""
    with_frequency = installs.join(
        aggregate_for_skew_join(installs, ["version_id"], "count(*) AS holders"),
        "version_id",
    )
    ranked = with_row_number_per_key(
        with_frequency, ["env_id"], ["holders", "version_id"], "place"
    )
    return ranked.where("holders > 1")


def _build_bitmap_signatures(installs: DataFrame) -> DataFrame:
    """Return each environment's ``size`` and a ``bitmap`` in which each version flips one bit."""
    bits = installs.selectExpr(
        "env_id", f"int(pmod(xxhash64(version_id), {64 * len(_BITMAP_WORDS)})) AS bit"
    )
    word_exprs = (
        f"bit_xor(IF(bit DIV 64 = {word}, shiftleft(1L, bit), 0))"
        for word in _BITMAP_WORDS
    )
    return aggregate_for_skew_join(
        bits,
        ["env_id"],
        "count(*) AS size",
        f"array({', '.join(word_exprs)}) AS bitmap",
    )


def _to_fraction(value: float) -> tuple[int, int]:
    """Convert a threshold to (numerator, denominator) so that boundary cases compare exactly."""
    return Fraction(value).limit_denominator(10**6).as_integer_ratio()
