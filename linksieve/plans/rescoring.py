"""Score the request log with two saved model versions to measure the impact of retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.labels import is_malicious
from linksieve.plans.daily_output import MAX_ROWS_PER_PASS, DailyOutput
from linksieve.plans.registry import ModelRegistry
from linksieve.sources import files

_VERSION_PREFIXES = ("old", "new")
_SCHEMA = (
    "request_id bigint, client_id bigint, old_version int, old_prediction int, new_version int, "
    "new_prediction int, url string"
)


class Rescoring:
    """Compares a registry's two latest model versions, pinned when the folder is first used."""

    def __init__(self, spark: SparkSession, folder: str, registry: ModelRegistry):
        versions_path = f"{folder}/versions.json"
        if not files.exists(spark, versions_path):
            latest = registry.versions()[-len(_VERSION_PREFIXES) :]
            if len(latest) < len(_VERSION_PREFIXES):
                raise FileNotFoundError(
                    f"rescoring needs two model versions, but found {latest}"
                )
            files.write_json(
                spark, dict(zip(_VERSION_PREFIXES, latest, strict=True)), versions_path
            )
        self._versions = files.read_json(spark, versions_path)
        self._models = {
            prefix: registry.load(version) for prefix, version in self._versions.items()
        }
        self._output = DailyOutput(spark, f"{folder}/verdicts", _SCHEMA)

    def catch_up(
        self, requests: DataFrame, max_rows_per_pass: int = MAX_ROWS_PER_PASS
    ) -> None:
        """Score unprocessed requests with both models in one scan and write the predictions."""
        self._output.catch_up(requests, self._judge, max_rows_per_pass)

    def verdicts(self) -> DataFrame:
        """Return both predictions and model versions per request, with the URL on disagreement."""
        return self._output.read()

    def changed_urls(self) -> DataFrame:
        """Return the URLs flagged by only one model version.

        Each row includes both margin thresholds and the URL's request and distinct client counts.
        """
        changed = self.verdicts().where(
            F.col("old_prediction") != F.col("new_prediction")
        )
        thresholds = [
            F.lit(model.margin_threshold).cast("double").alias(f"{prefix}_threshold")
            for prefix, model in self._models.items()
        ]
        return changed.groupBy(
            "url", is_malicious("new_prediction").alias("flagged_now")
        ).agg(
            *thresholds,
            F.count("*").alias("n_requests"),
            F.count_distinct("client_id").alias("n_clients"),
        )

    def _judge(self, requests: DataFrame) -> DataFrame:
        for prefix, model in self._models.items():
            requests = model.score(requests).select(
                *requests.columns,
                F.lit(self._versions[prefix]).alias(f"{prefix}_version"),
                F.col("prediction").alias(f"{prefix}_prediction"),
            )
        predictions_differ = F.col("old_prediction") != F.col("new_prediction")
        return requests.withColumn("url", F.when(predictions_differ, F.col("url")))
