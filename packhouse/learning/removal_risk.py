"""Predict the probability that a new install is removed early, based on the audit log.

Fits a logistic regression on historical early-removal rates per environment, user, package and
version, plus context features of the install. Training uses only log entries from before the
scoring cutoff, and only installs old enough for their label to be known by then.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.functions.times import timestamp_literal
from packhouse.operators.history import installs_with_next_action, logged_actions
from packhouse.operators.skew import aggregate_for_skew_join
from packhouse.registry import Registry
from packhouse.sources.scratch import scratch_table

_ENTITY_COLUMNS = ("env_id", "user_id", "package_id", "version_id")
# Training rows are in folds 0 to 4 and use out-of-fold removal rates to avoid target leakage.
# Rows to score are in this fold, so their rates come from all training rows.
_SCORING_FOLD = 5
# Smoothing pseudo-count that shrinks the rate of a rarely seen entity towards the base rate.
_PRIOR_INSTALLS = 10
# Iteration limit. The fit normally converges in tens of iterations, so reaching it is an error.
_FAILED_AFTER = 10_000

# In order: unknown environment, installed during initial setup, environment age, missing release
# date, release age, pre-release.
_CONTEXT_FEATURES = (
    "is_known IS NOT true",
    "env_age <= 1",
    "ln(1 + greatest(env_age, 0))",
    "release_date IS NULL",
    "ln(1 + greatest(datediff(day, release_date), 0))",
    "is_prerelease",
)


def score_installs(
    registry: Registry, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Return installs from ``cutoff`` on, with predicted ``risk`` and actual ``removed_soon``."""
    examples = scratch_table(_build_examples(registry, cutoff, horizon_days))
    train_df = examples.where(f"fold != {_SCORING_FOLD}")
    scoring_df = examples.where(f"fold = {_SCORING_FOLD}")
    num_installs, num_removed = train_df.selectExpr(
        "count(*)", "count_if(removed_soon)"
    ).first()
    base_rate = (num_removed + 1) / (num_installs + 2)
    risk = F.lit(base_rate)
    if 0 < num_removed < num_installs:
        feature_tables = _build_feature_tables(registry, train_df, base_rate)
        risk = _fit_regression(_with_features(train_df, *feature_tables))
        scoring_df = _with_features(scoring_df, *feature_tables)
    return scoring_df.select(
        "audit_id", "env_id", "version_id", "removed_soon", risk.alias("risk"), "at"
    )


def evaluate(scored_df: DataFrame, until: datetime) -> DataFrame:
    """Return a single row with the exact ROC AUC for installs before ``until``.

    The AUC is null unless both classes are present.
    """
    eval_df = scored_df.where(F.col("at") < timestamp_literal(until))
    counts = eval_df.selectExpr(
        "count(*) AS installs", "count_if(removed_soon) AS removed_soon"
    )
    num_installs, num_removed = counts.first()
    auc = None
    if 0 < num_removed < num_installs:
        predictions = eval_df.selectExpr(
            "risk AS rawPrediction", "double(removed_soon) AS label"
        )
        auc = BinaryClassificationEvaluator(numBins=0).evaluate(predictions)
    return counts.withColumn("area_under_roc", F.lit(auc).cast("double"))


def _build_examples(
    registry: Registry, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Build the training and scoring examples, with their ``fold`` and ``removed_soon`` label."""
    actions = (
        logged_actions(registry.audit_log)
        .where("at IS NOT NULL")
        .withColumn("is_past", F.col("at") < timestamp_literal(cutoff))
    )
    is_label_known = F.col("at") < timestamp_literal(
        cutoff - timedelta(days=horizon_days)
    )
    removed_soon_sql = (
        f"NOT sequel.is_install AND sequel.at <= at + INTERVAL {horizon_days:d} DAYS"
    )
    return (
        installs_with_next_action(actions, next_ever="true", next_past="is_past")
        .where(is_label_known | ~F.col("is_past"))
        .withColumn("sequel", F.expr("IF(is_past, next_past, next_ever)"))
        .selectExpr(
            "audit_id",
            "env_id",
            "version_id",
            "at",
            f"nvl({removed_soon_sql}, false) AS removed_soon",
            f"IF(is_past, int(pmod(xxhash64(audit_id), {_SCORING_FOLD})), {_SCORING_FOLD}) AS fold",
        )
    )


def _build_feature_tables(
    registry: Registry, train_df: DataFrame, base_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Build the environment and version feature tables.

    User and package log odds are denormalized into them, so installs need only two joins.
    """
    environments = registry.environments.selectExpr(
        "env_id", "user_id", "created_at", "user_id IS NOT NULL AS is_known"
    )
    versions = registry.versions.selectExpr(
        "version_id",
        "package_id",
        "release_date",
        "version_no RLIKE '[A-Za-z]' AS is_prerelease",
    )
    return (
        _with_log_odds(environments, "env_id", "user_id", train_df, base_rate),
        _with_log_odds(versions, "version_id", "package_id", train_df, base_rate),
    )


def _with_log_odds(
    df: DataFrame,
    entity_key: str,
    parent_key: str,
    train_df: DataFrame,
    base_rate: float,
) -> DataFrame:
    """Add removal log odds relative to the overall log odds, per entity and per parent.

    Each added column is an array with one out-of-fold value per fold. Entities that appear only in
    the audit log also get a row.
    """
    folds = range(_SCORING_FOLD + 1)
    count_exprs = {
        f"{name}_{fold}": f"count_if(fold != {fold} AND {condition})"
        for name, condition in (("gone", "removed_soon"), ("kept", "NOT removed_soon"))
        for fold in folds
    }

    def build_out_of_fold_sql(fold: int) -> str:
        removed = f"gone_{fold} / {base_rate}D"
        retained = f"kept_{fold} / {1 - base_rate}D"
        return f"ln(({removed} + {_PRIOR_INSTALLS}) / ({retained} + {_PRIOR_INSTALLS}))"

    log_odds_sql = f"array({', '.join(map(build_out_of_fold_sql, folds))})"
    entity_counts = train_df.groupBy(entity_key).agg(
        *(F.expr(count_exprs[n]).alias(n) for n in count_exprs)
    )
    entities = scratch_table(df.join(entity_counts, entity_key, "full"))
    parent_counts = aggregate_for_skew_join(
        entities, [parent_key], *(f"sum({name}) AS {name}" for name in count_exprs)
    )
    return scratch_table(
        entities.selectExpr(*df.columns, f"{log_odds_sql} AS {entity_key}_odds")
        .join(
            parent_counts.selectExpr(
                parent_key, f"{log_odds_sql} AS {parent_key}_odds"
            ),
            parent_key,
            "left",
        )
        .drop(parent_key)
    )


def _with_features(
    installs: DataFrame, environments: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add a ``features`` array containing the context features and each entity's log odds."""

    def select_fold_odds(*entity_keys: str) -> dict[str, Column]:
        return {f"{key}_odds": F.expr(f"{key}_odds[fold]") for key in entity_keys}

    features = [*_CONTEXT_FEATURES, *(f"{key}_odds" for key in _ENTITY_COLUMNS)]
    features_sql = ", ".join(f"nvl(double({feature}), 0)" for feature in features)
    return (
        installs.selectExpr("*", "to_date(at) AS day")
        .join(environments, "env_id", "left")
        .withColumns(
            {
                "env_age": F.datediff("day", "created_at"),
                **select_fold_odds("env_id", "user_id"),
            }
        )
        .join(versions, "version_id", "left")
        .withColumns(select_fold_odds("version_id", "package_id"))
        .selectExpr(*installs.columns, f"array({features_sql}) AS features")
    )


def _fit_regression(train_df: DataFrame) -> Column:
    """Fit the logistic regression and return its prediction as an expression over ``features``."""
    feature_vector = array_to_vector(F.col("features")).alias("features")
    # Materialize the input, since fitting scans it several times and would recompute the joins.
    train_df = scratch_table(train_df.select("features", "removed_soon"))
    examples = train_df.select(feature_vector, F.expr("double(removed_soon) AS label"))
    model = LogisticRegression(regParam=1e-3, maxIter=_FAILED_AFTER, tol=1e-7).fit(
        examples
    )
    if model.summary.totalIterations >= _FAILED_AFTER:
        raise RuntimeError(
            f"the regression did not converge in {_FAILED_AFTER} iterations"
        )
    terms = (
        f"{weight:e}D * features[{i}]" for i, weight in enumerate(model.coefficients)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:e}D + {' + '.join(terms)})))")
