"""Diagnostics for a fitted logistic regression model: coefficients and training metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.operators import curves
from linksieve.operators.learners import Examples
from linksieve.operators.model import LinearModel
from linksieve.plans.holdout import surest_benign
from linksieve.plans.training_set import TrainingSet
from linksieve.sources.files import stage


def diagnostics(model: LinearModel, data: TrainingSet) -> dict[str, DataFrame]:
    """Return the coefficients, loss history, training curves and top benign URLs, keyed by name."""
    spark = data.train.rows.sparkSession
    scored_df = stage(
        model.score_features(data.train.rows).select("label", "probability"), "scores"
    )
    thresholds_df = stage(
        curves.confusion_by_threshold(scored_df, score="probability"), "thresholds"
    )
    return {
        "coefficients": model.sorted_coefficients(spark),
        "loss_history": model.history(spark).coalesce(1),
        "training_auc": curves.auc_from_thresholds(thresholds_df),
        "roc_curve": curves.roc_curve(thresholds_df),
        "pr_curve": curves.pr_curve(thresholds_df),
        "f_measure_curve": curves.f_measure_curve(thresholds_df),
        "surest_benign": surest_benign(model.score_features(data.test.rows)),
    }


def training_and_audit_auc(
    model: LinearModel, train: Examples, audit_df: DataFrame
) -> DataFrame:
    """Return one row with the exact AUC and row count of the training and unseen audit sets."""

    def tag_split(scored_df: DataFrame, is_train: bool) -> DataFrame:
        return scored_df.select("label", "margin", F.lit(is_train).alias("seen"))

    def aggregate_split(
        in_split: Column, count_alias: str, auc_alias: str
    ) -> list[Column]:
        n_rows = F.when(in_split, F.col("n_positive") + F.col("n_negative")).otherwise(
            0
        )
        return [
            F.sum(n_rows).alias(count_alias),
            F.max(F.when(in_split, F.col("auc"))).alias(auc_alias),
        ]

    combined_df = tag_split(model.score_features(train.rows), True).union(
        tag_split(model.score(audit_df), False)
    )
    return curves.roc_auc(stage(combined_df, "scores"), ["seen"], "margin").agg(
        *aggregate_split(F.col("seen"), "n_train", "training_auc"),
        *aggregate_split(~F.col("seen"), "n_audit", "audit_auc"),
    )
