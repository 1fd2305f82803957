"""Catalog queries over packages and their releases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.text import (
    apply_collation,
    fold_text,
    matches_keyword,
    contains_keyword,
)
from packhouse.operators.ordering import (
    with_global_row_number,
    with_row_number_per_key,
    with_preceding_values,
)
from packhouse.operators.skew import aggregate_for_skew_join, aggregate_by_key
from packhouse.registry import Registry
from packhouse.sources.scratch import checkpoint


def search_by_description(registry: Registry, keyword: str) -> DataFrame:
    """Return packages whose description contains ``keyword``, ignoring case and accents."""
    return registry.packages.where(contains_keyword("description", keyword))


def search_by_name(registry: Registry, keywords: str | Sequence[str]) -> DataFrame:
    """Return one row per keyword and package whose name contains it, using a single scan.

    Case and accents are ignored; ``_`` and ``%`` in a keyword are wildcards.
    """
    keywords = (
        [keywords] if isinstance(keywords, str) else list(dict.fromkeys(keywords))
    )
    if not keywords:
        raise ValueError("give at least one search keyword")
    matched_keywords = F.array(
        *(F.when(matches_keyword("name", keyword), keyword) for keyword in keywords)
    )
    return (
        registry.packages.withColumn("name", fold_text("package_name"))
        .select(
            F.explode(matched_keywords).alias("keyword"),
            "package_id",
            "package_name",
            "description",
        )
        .where("keyword IS NOT NULL")
    )


def versions_released_between(registry: Registry, start: date, end: date) -> DataFrame:
    """Return versions released between ``start`` and ``end``, inclusive."""
    released = registry.versions.where(F.col("release_date").between(start, end))
    return released.select("version_id", "version_no")


def versions_numbered(registry: Registry, version_no: str) -> DataFrame:
    """Find versions of any package whose full version string equals ``version_no``."""
    return registry.versions.where(apply_collation("version_no") == version_no)


def standalone_versions(registry: Registry) -> DataFrame:
    """Find versions that declare no dependencies."""
    dependents = registry.dependencies.selectExpr(
        "dependent_version_id AS version_id"
    ).distinct()
    standalone = registry.versions.join(dependents, "version_id", "left_anti")
    return standalone.select("version_id", "version_no")


def packages_with_most_versions(registry: Registry) -> DataFrame:
    """Return the packages with the most versions, including ties."""
    counts = count_versions_per_package(registry)
    max_count = counts.selectExpr("max(versions)").scalar()
    return counts.where(F.col("versions") == max_count).select("package_id")


def list_versions(registry: Registry) -> DataFrame:
    """Return the catalog with a global ``row_no`` ordered by package name and version string."""
    order = [
        apply_collation("package_name"),
        apply_collation("version_no"),
        "version_id",
    ]
    return with_global_row_number(get_named_versions(registry), order, "row_no")


def release_dependency_changes(registry: Registry) -> DataFrame:
    """Return the requirements ADDED, DROPPED or CHANGED between consecutive releases of a package.

    Releases are ordered by date, then id; those with a null date are excluded.
    """
    consecutive_releases = with_preceding_values(
        registry.versions.where("release_date IS NOT NULL").drop("version_no"),
        keys=["package_id"],
        order=["release_date", "version_id"],
        previous_version_id=F.col("version_id"),
    ).where("previous_version_id IS NOT NULL")
    join_key = [
        "version_id",
        "required_package_id",
        "package_id",
        "previous_version_id",
    ]

    def get_constraints(version_col: str, alias: str) -> DataFrame:
        dependencies = registry.dependencies.withColumnRenamed(
            "dependent_version_id", version_col
        )
        constraint_sql = f"struct(constraint_desc) AS {alias}"
        return consecutive_releases.join(dependencies, version_col).selectExpr(
            *join_key, constraint_sql
        )

    change_kind_sql = """CASE WHEN old IS NULL THEN 'ADDED'
                          WHEN new IS NULL THEN 'DROPPED'
                          WHEN NOT new.constraint_desc <=> old.constraint_desc THEN 'CHANGED'
                     END AS change_kind"""
    return (
        get_constraints("version_id", "new")
        .join(get_constraints("previous_version_id", "old"), join_key, "full")
        .selectExpr(*join_key, change_kind_sql)
        .where("change_kind IS NOT NULL")
    )


def lookalike_package_names(registry: Registry) -> DataFrame:
    """Find pairs of packages whose folded names are within an edit distance of 1.

    Each name gets blocking keys for every split position, with and without the character at that
    position. Names share a key only if they differ by at most one edit there, so the cost is
    proportional to the total name length plus the number of pairs returned.

    Every join is hinted as a sort-merge join. Spark estimates the exploded keys to be no larger
    than the source names, and would otherwise collect them on the driver to broadcast them.
    """
    folded_packages = checkpoint(
        registry.packages.select(
            "package_id", "package_name", fold_text("package_name").alias("name")
        )
    )
    distinct_names = folded_packages.groupBy("name").agg(
        F.expr("min(package_id) AS name_id"), F.expr("count(*) AS n")
    )

    def build_blocking_keys(deleted_chars: int) -> DataFrame:
        suffix_sql = f"substring(name, at + 1 + {deleted_chars})"
        return (
            distinct_names.where(f"length(name) >= {deleted_chars}")
            .selectExpr(
                "*", f"explode(sequence(0, length(name) - {deleted_chars})) AS at"
            )
            .selectExpr("name_id", f"xxhash64(at, left(name, at), {suffix_sql}) AS cut")
        )

    deletion_keys = build_blocking_keys(deleted_chars=1)
    all_keys = deletion_keys.unionByName(
        build_blocking_keys(deleted_chars=0)
    ).withColumnRenamed("name_id", "partner_id")
    key_matches = (
        deletion_keys.hint("merge").join(all_keys, "cut").where("name_id != partner_id")
    )
    candidates = key_matches.selectExpr(
        "least(name_id, partner_id) AS id_a", "greatest(name_id, partner_id) AS id_b"
    ).distinct()
    side_a, side_b = (
        folded_packages.toDF(f"id_{side}", f"stored_{side}", side).hint("merge")
        for side in "ab"
    )
    fuzzy_matches = (
        candidates.join(side_a, "id_a")
        .join(side_b, "id_b")
        .where("levenshtein(a, b, 1) = 1")
        .selectExpr("a", "b", "1 AS distance")
    )
    exact_matches = distinct_names.where("n > 1").selectExpr(
        "name AS a", "name AS b", "0 AS distance"
    )
    return (
        fuzzy_matches.unionByName(exact_matches)
        .join(side_a, "a")
        .join(side_b, "b")
        .where("distance = 1 OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS package_id_1",
            "greatest(id_a, id_b) AS package_id_2",
            "IF(id_a < id_b, stored_a, stored_b) AS package_name_1",
            "IF(id_a < id_b, stored_b, stored_a) AS package_name_2",
            "distance",
        )
    )


def get_named_versions(registry: Registry) -> DataFrame:
    """Return ``version_id``, ``package_name`` and ``version_no`` for versions of known packages."""
    named_versions = registry.versions.join(registry.packages, "package_id")
    return named_versions.select("version_id", "package_name", "version_no")


def get_version_packages(registry: Registry) -> DataFrame:
    """Return the mapping from ``version_id`` to ``package_id``."""
    return registry.versions.select("version_id", "package_id")


def count_versions_per_package(registry: Registry) -> DataFrame:
    """Count ``versions`` per ``package_id``, omitting packages that have none."""
    return aggregate_by_key(registry.versions, ["package_id"], "count(*) AS versions")


def flag_outdated_versions(registry: Registry) -> DataFrame:
    """Return versions with ``is_outdated`` and their package's ``newest_version_id``.

    Versions are compared by release date, never by version number. A version with a null date, or
    one that ties for the latest date, is not outdated; among ties the largest id is the newest.
    """
    latest_releases = aggregate_for_skew_join(
        registry.versions,
        ["package_id"],
        "max(release_date) AS newest_date",
        "max(struct(release_date, version_id)).version_id AS newest_version_id",
    )
    is_outdated = F.expr("nvl(release_date < newest_date, false)")
    flagged = registry.versions.join(latest_releases, "package_id").withColumn(
        "is_outdated", is_outdated
    )
    return flagged.drop("newest_date")


def rank_versions_by_recency(registry: Registry) -> DataFrame:
    """Rank each package's versions as ``preference``: 1 for the newest, null dates last."""
    order = [F.desc_nulls_last("release_date"), F.desc("version_id")]
    versions = registry.versions.drop("version_no")
    return with_row_number_per_key(versions, ["package_id"], order, "preference").drop(
        "release_date"
    )
