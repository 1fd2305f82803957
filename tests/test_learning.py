"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from packhouse import open_registry
from packhouse.cli import JOBS
from packhouse.learning import communities, recommendations
from packhouse.sources.scratch import scratch_table
from tests.row_by_row import owners, install_durations
from tests.support import bag, read_rows, read_tables, write_file, write_tables


def expected_labels(folder):
    timestamped_rows = [
        row for row in read_rows(folder, "install_audit_log") if row["action_timestamp"]
    ]
    horizon = timedelta(days=30)
    return bag(
        (
            row["audit_id"],
            row["env_id"],
            row["version_id"],
            duration is not None and duration <= horizon,
        )
        for row, duration in install_durations(timestamped_rows)
        if row["action_timestamp"] >= datetime(2025, 11, 1)
    )


def check_recommendations(folder, rows):
    """Validate each environment's recommendations and return the popularity baseline's hit rate."""
    tables = read_tables(folder)
    installed_by_env = defaultdict(set)
    recs_by_env = defaultdict(list)
    package_by_version = owners(tables)
    for install in tables["environment_package"]:
        if install["version_id"] in package_by_version:
            installed_by_env[install["env_id"]].add(
                package_by_version[install["version_id"]]
            )
    requested = {
        (request["env_id"], package_by_version.get(request["version_id"]))
        for request in tables["install_request"]
        if request["op"] == "INSTALL"
    }
    env_counts = Counter(
        package for packages in installed_by_env.values() for package in packages
    )
    popular = sorted(env_counts, key=lambda package: (-env_counts[package], package))
    for row in sorted(rows):
        recs_by_env[row.env_id].append(row)
        assert row.requested == ((row.env_id, row.package_id) in requested)
    assert recs_by_env.keys() <= installed_by_env.keys()
    hits = []
    for env, packages in installed_by_env.items():
        candidates, recs = [
            package for package in popular if package not in packages
        ], recs_by_env[env]
        assert [row.rank_no for row in recs] == list(range(1, len(candidates[:5]) + 1))
        assert len({row.package_id for row in recs}.intersection(candidates)) == len(
            recs
        )
        assert recs == sorted(recs, key=lambda row: -row.score)
        hits += [(env, package) in requested for package in candidates[:5]]
    return sum(hits) / max(1, len(hits))


def test_recommendations_outperform_popularity_baseline(spark, medium_dir, tmp_path):
    rows = JOBS["package_recommendations"](
        spark, medium_dir, target_dir=str(tmp_path)
    ).collect()
    baseline_hit_rate = check_recommendations(medium_dir, rows)
    model_hit_rate = sum(row.requested for row in rows) / len(rows)
    assert model_hit_rate > 1.5 * baseline_hit_rate
    reported = {
        row["recommender"]: row["hit_rate"] for row in read_rows(tmp_path, "hit_rates")
    }
    assert reported == pytest.approx(
        {"model": model_hit_rate, "most_held": baseline_hit_rate}
    )


def test_recommendations_are_top_scoring_candidates(spark, small_dir):
    model = recommendations.train(open_registry(spark, small_dir))
    candidates_df = model.memberships.join(model.affinities, "cohort")
    scores = candidates_df.join(
        model.held, ["env_id", "package_id"], "left_anti"
    ).toPandas()
    max_scores = scores.groupby(["env_id", "package_id"]).affinity.max()
    recs = (
        recommendations.recommend(model, 5)[0]
        .toPandas()
        .set_index(["env_id", "package_id"])
    )
    max_excluded = max_scores.drop(recs.index, errors="ignore").groupby("env_id").max()
    min_recommended = recs.score.groupby("env_id").min()
    assert (
        len(max_excluded)
        and (max_excluded <= min_recommended[max_excluded.index]).all()
    )


def test_recommendations_do_not_depend_on_requests(spark, tangled_dir, empty_dir):
    with_requests_df = JOBS["package_recommendations"](spark, tangled_dir)
    without_requests_df = JOBS["package_recommendations"](
        spark, tangled_dir, feed_dir=empty_dir
    )
    check_recommendations(tangled_dir, with_requests_df.collect())
    assert bag(with_requests_df.drop("requested")) == bag(
        without_requests_df.drop("requested")
    )


def test_removal_risk_has_high_auc_on_held_out_installs(spark, medium_dir, tmp_path):
    scored_df = JOBS["removal_risk"](spark, medium_dir, str(tmp_path))
    assert bag(scored_df.drop("risk")) == expected_labels(medium_dir)
    eval_pdf = pd.DataFrame(read_rows(tmp_path, "risks"))
    assert eval_pdf.risk.between(0, 1).all()
    eval_pdf = eval_pdf[eval_pdf["at"] < "2026-01-01"]
    num_positives = eval_pdf.removed_soon.sum()
    num_negatives = (~eval_pdf.removed_soon).sum()
    auc = (
        eval_pdf.risk.rank()[eval_pdf.removed_soon].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc > 0.85
    assert read_rows(tmp_path, "evaluation")[0]["area_under_roc"] == pytest.approx(auc)


def test_removal_risk_has_no_leakage_from_scoring_period(spark, tangled_dir, tmp_path):
    log = read_rows(tangled_dir, "install_audit_log")
    late_removal = {"action": "REMOVED", "action_timestamp": datetime(2025, 11, 30)}
    log += [row | late_removal | {"audit_id": row["audit_id"] + 1} for row in log]
    write_file(tmp_path / "install_audit_log.parquet", "install_audit_log", log)
    original_df = JOBS["removal_risk"](spark, tangled_dir)
    modified_df = JOBS["removal_risk"](spark, [tangled_dir, tmp_path])
    assert (
        bag(original_df.drop("risk"))
        == expected_labels(tangled_dir)
        != bag(modified_df.drop("risk"))
    )
    risks = [
        dict(df.select("audit_id", "risk").collect())
        for df in (original_df, modified_df)
    ]
    assert risks[0] == pytest.approx(risks[1], abs=1e-5)


def test_community_detection_recovers_planted_communities(spark, tmp_path):
    rng, hub, isolated = random.Random(0), 1, 999
    planted_communities = [range(start, start + 12) for start in range(100, 700, 100)]
    packages = [
        hub,
        isolated,
        *(package for members in planted_communities for package in members),
    ]
    tables = {
        "software_package": [(package, f"package {package}") for package in packages],
        "package_version": [(package, package, "1") for package in packages],
        "package_dependency": [
            (package, required)
            for members in planted_communities
            for package in members
            for required in {hub, rng.choice(members), 12345}
        ],
        "environment_package": [
            (env, package, 1)
            for env in range(300)
            for package in {
                hub,
                rng.choice(packages[2:]),
                *rng.sample(planted_communities[env % 6], 5),
            }
        ],
    }
    folder = write_tables(tmp_path / "in", tables)
    target = str(tmp_path / "out")
    rows = JOBS["package_communities"](spark, folder, target).collect()
    assignments = {row.package_id: row for row in rows}
    assert sorted(assignments) == sorted(packages)
    labels = [
        {assignments[package].community_id for package in members}
        for members in planted_communities
    ]
    assert [len(label) for label in labels] == [1] * 6 and len(set.union(*labels)) == 6
    assert (
        assignments[isolated].community_size == 1
        and assignments[isolated].cohesion is None
    )
    assert (
        sum(edge["dependencies"] for edge in read_rows(target, "community_links"))
        == 2 * 72
    )


def test_community_detection_runs_to_convergence(spark, small_dir):
    edges_df = scratch_table(
        communities.build_weighted_package_graph(open_registry(spark, small_dir))
    )
    labels_df = communities.detect_communities(edges_df)
    assert 1 < labels_df.select("label").distinct().count() < labels_df.count() / 2
    assert communities.refine_communities(edges_df, labels_df) is None


@pytest.mark.parametrize(
    "job",
    [
        "package_recommendations",
        "removal_risk",
        "package_communities",
        "resolve_install_plan",
    ],
)
def test_empty_registry_returns_no_rows(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).isEmpty()
