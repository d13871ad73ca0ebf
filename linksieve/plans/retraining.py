"""Scheduled retraining that promotes a model only if it beats the served one on the audit set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators import evaluation, profiling, sampling, tuning
from linksieve.operators.learners import (
    Examples,
    Learner,
    LinearSvm,
    LogisticRegression,
    NaiveBayes,
    require_both_classes,
)
from linksieve.operators.model import LinearModel, score_with_each
from linksieve.plans.ingest import DeliveryStore
from linksieve.plans.label_store import LabelStore
from linksieve.plans.registry import (
    DEFAULT_PROMOTION,
    INCUMBENT,
    ModelRegistry,
    PromotionRule,
)
from linksieve.sources import files
from linksieve.sources.stores import AppendTable
from linksieve.sources.tables import literal_table

_METRICS = ("auc", *evaluation.RATES)
_AUDIT_SCHEMA = (
    "model string, settings string, validation_auc double, n_train bigint, n_audit bigint, "
    "audit_auc double, audit_accuracy double, audit_precision double, audit_recall double, "
    "audit_f1 double, served boolean, promoted boolean, run bigint"
)


def model_families(
    grid: Sequence[LogisticRegression] = tuning.penalty_grid(),
) -> dict[str, Sequence[Learner]]:
    """Return the tuning candidates per model family, slowest first to avoid stragglers."""
    reg_params = dict.fromkeys(candidate.reg_param for candidate in grid)
    return {
        "linear_svm": [LinearSvm(reg_param) for reg_param in reg_params],
        "logreg": grid,
        "naive_bayes": [NaiveBayes(smoothing) for smoothing in (0.1, 1.0, 10.0)],
    }


FAMILIES = model_families()


class Retraining:
    """Retraining job that persists deliveries, labels, models and audit history between runs.

    Ingested data and completed fits are saved, so an interrupted run can be resumed by rerunning.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._search_folder = f"{folder}/search"
        self.deliveries = DeliveryStore(spark, f"{folder}/deliveries")
        self.labels = LabelStore(spark, f"{folder}/labels")
        self.registry = ModelRegistry(spark, f"{folder}/models")
        self.audits = AppendTable(spark, f"{folder}/audits", _AUDIT_SCHEMA)

    def take_in(self, labeled: DataFrame, updates: DataFrame, lines: DataFrame) -> None:
        """Incrementally ingest labeled rows, label updates and delivered lines."""
        self.labels.import_rows(labeled)
        self.labels.merge(updates)
        self.deliveries.load(lines)

    @files.scratch_scope()
    def retrain(
        self,
        audit_df: DataFrame,
        families: Mapping[str, Sequence[Learner]] = FAMILIES,
        promotion_rule: PromotionRule = DEFAULT_PROMOTION,
        n_folds: int = sampling.N_FOLDS,
        tuned_thresholds: bool = False,
    ) -> DataFrame:
        """Tune each family, audit its best model against the served one, and decide on promotion.

        If no model is served yet, the best challenger is promoted. With ``tuned_thresholds``, each
        challenger is evaluated and served at the threshold that maximizes its training F1. The
        audit set is never used for fitting or tuning. Returns this run's audit history rows, one
        per model.
        """
        self._carry_out_last_decision()
        require_both_classes(profiling.class_balance(audit_df).first(), "the audit set")
        examples = self._examples(n_folds)
        with examples.cached() as cached:
            searches = tuning.cross_validate_each(cached, families, self._search_folder)
            challengers = {name: search.model for name, search in searches.items()}
            if tuned_thresholds:
                for name, model in challengers.items():
                    challengers[name] = tuning.tune_margin_threshold(model, cached)

        audit_metrics = self._audit(audit_df, examples, challengers)
        winner = promotion_rule.choose(audit_metrics.collect())
        should_promote = winner != INCUMBENT
        run_id = self.audits.next_batch()
        is_served = F.col("model") == winner
        run_cols = {
            "served": is_served,
            "promoted": is_served & should_promote,
            "run": F.lit(run_id).cast("bigint"),
        }
        report = audit_metrics.join(self._describe(searches, examples), "model", "left")
        with files.publishing(self._spark, self.audits.path(run_id)) as staging_path:
            report.withColumns(run_cols).write.parquet(staging_path)
            if should_promote:
                self._winner_in(staging_path).promote(
                    challengers[winner], self.registry.next_version()
                )
        self._carry_out_last_decision()
        return self.audits.read([run_id])

    def _winner_in(self, run_path: str) -> ModelRegistry:
        """Return the registry in a run's audit folder, holding its winner at the target version."""
        return ModelRegistry(self._spark, f"{run_path}/_winner")

    def _carry_out_last_decision(self) -> None:
        """Apply the last run's promotion if it is still pending, e.g. after an interruption."""
        run_registry = self._winner_in(self.audits.path(self.audits.last_batch()))
        for version in set(run_registry.versions()) - set(self.registry.versions()):
            self.registry.promote(run_registry.load(version), version)

    def _examples(self, n_folds: int) -> Examples:
        """Build examples from all labeled URLs, assigning folds by URL to prevent leakage."""
        labeled = profiling.union_datasets(
            self.labels.read(), self.deliveries.accepted()
        )
        return Examples.from_urls(sampling.with_fold(labeled, "url", n_folds), ["fold"])

    def _audit(
        self,
        audit_df: DataFrame,
        examples: Examples,
        challengers: Mapping[str, LinearModel],
    ) -> DataFrame:
        urls = audit_df.select("url", "label")
        scored = score_with_each(challengers, examples.featurizer.with_features(urls))
        incumbent = self.registry.served()
        if incumbent:
            incumbent_scores = incumbent.score(urls).withColumn(
                "model", F.lit(INCUMBENT)
            )
            scored = scored.union(incumbent_scores.select(*scored.columns))
        scored = files.stage(scored.drop("url"), "audit-scores")
        audit_metrics = evaluation.quality_report(scored, ["model"], "margin").select(
            "model",
            F.col("total").alias("n_audit"),
            *[F.col(name).alias(f"audit_{name}") for name in _METRICS],
        )
        return files.stage(audit_metrics, "audit")

    def _describe(
        self, searches: Mapping[str, tuning.SearchResult], examples: Examples
    ) -> DataFrame:
        return literal_table(
            self._spark,
            "model string, settings string, validation_auc double, n_train bigint",
            list(searches),
            [repr(search.best) for search in searches.values()],
            [search.mean_aucs[search.best_index] for search in searches.values()],
            [examples.balance.n_rows] * len(searches),
        )
