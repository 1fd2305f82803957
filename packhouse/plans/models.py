"""Jobs that train and apply models and write their evaluation metrics."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from packhouse.learning import communities, recommendations
from packhouse.learning.removal_risk import evaluate, score_installs
from packhouse.schema import (
    AUDIT_LOG,
    ENVIRONMENTS,
    INSTALL_REQUESTS,
    INSTALLS,
    STATE_TABLES,
    VERSIONS,
)
from packhouse.sources.output import Output
from packhouse.sources.tables import Folders, open_registry, read_table

log = logging.getLogger(__name__)


def package_recommendations(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    count: int = 5,
    hash_functions: int = recommendations.NUM_HASH_FUNCTIONS,
) -> DataFrame:
    """Recommend packages for each environment based on installs in similar environments.

    Install requests are used only for evaluation, not training. ``hit_rates`` reports the
    fraction of recommendations that were requested, for both the model and a popularity baseline.
    """
    registry = open_registry(spark, registry_dir)
    requests_df = read_table(spark, feed_dir or registry_dir, INSTALL_REQUESTS)
    inputs = [
        (registry_dir, [INSTALLS, VERSIONS]),
        (feed_dir or registry_dir, [INSTALL_REQUESTS]),
    ]
    output = Output(
        spark, target_dir, "package_recommendations", inputs, (count, hash_functions)
    )
    model = recommendations.train(registry, hash_functions)
    recommendations_df, baseline_df = (
        recommendations.with_requested_flag(registry, df, requests_df)
        for df in recommendations.recommend(model, count)
    )
    recommendations_df = output.write("recommendations", recommendations_df)
    hit_rates_df = output.write(
        "hit_rates",
        recommendations.hit_rates(model=recommendations_df, most_held=baseline_df),
    )
    log.info("recommendations that were requested: %s", hit_rates_df.collect())
    return recommendations_df


def removal_risk(
    spark: SparkSession,
    registry_dir: Folders,
    target_dir: str | None = None,
    scored_from: datetime = datetime(2025, 11, 1),
    judged_until: datetime = datetime(2026, 1, 1),
    horizon_days: int = 30,
) -> DataFrame:
    """Predict which new installs will be removed within ``horizon_days``.

    ``evaluation`` contains the ROC AUC for scored installs before ``judged_until``, which should
    be at least ``horizon_days`` before the end of the audit log.
    """
    registry = open_registry(spark, registry_dir)
    settings = (scored_from, judged_until, horizon_days)
    inputs = [(registry_dir, [AUDIT_LOG, VERSIONS, ENVIRONMENTS])]
    output = Output(spark, target_dir, "removal_risk", inputs, settings)
    scored_df = output.write(
        "risks", lambda: score_installs(registry, scored_from, horizon_days)
    )
    evaluation_df = output.write(
        "evaluation", lambda: evaluate(scored_df, judged_until)
    )
    log.info("removal risk on held-out installs: %s", evaluation_df.first())
    return scored_df.drop("at")


def package_communities(
    spark: SparkSession, registry_dir: Folders, target_dir: str | None = None
) -> DataFrame:
    """Detect package communities and write them with the much smaller community-level graph."""
    registry = open_registry(spark, registry_dir)
    output = Output(
        spark, target_dir, "package_communities", [(registry_dir, STATE_TABLES)]
    )
    communities_df = output.write(
        "communities", lambda: communities.package_communities(registry)
    )
    output.write(
        "community_links", communities.community_links(registry, communities_df)
    )
    return communities_df
