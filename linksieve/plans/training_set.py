"""Undersample, featurize and split labeled URLs once, for every model to train and test on."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.draws import DEFAULT_SEED
from linksieve.operators import profiling, sampling
from linksieve.operators.features import Featurizer
from linksieve.operators.learners import Examples
from linksieve.operators.vocabulary import DEFAULT_RULE, VocabularyRule
from linksieve.sources import files


@dataclass(frozen=True)
class Preparation:
    """Settings for sampling, train/test splitting, featurization and fold assignment.

    ``key`` is the column hashed for deterministic sampling, splits and folds. If ``benign_rate``
    is unset, benign rows are sampled at a rate equal to the fraction of malicious rows.
    """

    key: str = "url_id"
    benign_rate: float | None = None
    train_share: float = sampling.TRAIN_SHARE
    seed: int = DEFAULT_SEED
    vocabulary: VocabularyRule = DEFAULT_RULE
    n_folds: int = sampling.N_FOLDS

    def __post_init__(self) -> None:
        if not 0 < self.train_share < 1:
            raise ValueError(
                f"train_share must be between 0 and 1, got {self.train_share}"
            )
        if self.benign_rate is not None and not 0 < self.benign_rate <= 1:
            raise ValueError(
                f"benign_rate must be above 0 and at most 1, got {self.benign_rate}"
            )

    def sample_and_split(self, labeled: DataFrame) -> DataFrame:
        sampled = sampling.undersample(labeled, self.key, self.benign_rate, self.seed)
        return sampling.with_split(sampled, self.key, self.train_share, self.seed)

    def class_counts(self, labeled: DataFrame) -> DataFrame:
        """Count rows per label at the ``all``, ``kept``, ``train`` and ``test`` stages."""
        rate = (
            sampling.malicious_share(labeled)
            if self.benign_rate is None
            else self.benign_rate
        )
        stages = sampling.sampling_stages(self.key, rate, self.train_share, self.seed)
        return profiling.class_counts(labeled, stages)


DEFAULT_PREPARATION = Preparation()


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Stored examples, each with its key, ``url``, ``label``, ``features`` and ``split``."""

    examples: Examples

    @classmethod
    def prepare(
        cls,
        labeled: DataFrame,
        folder: str,
        preparation: Preparation = DEFAULT_PREPARATION,
    ) -> TrainingSet:
        """Write ``examples/split=train``, ``examples/split=test``, ``vocabulary`` and ``counts``.

        Features are fitted on all kept rows, test rows included. For a test that is free of this
        leak and has the real class balance, see ``holdout.split_first_holdout``.
        """
        spark = labeled.sparkSession
        files.require_absent(spark, folder)
        columns = dict.fromkeys([preparation.key, "url", "label"])
        sampled = preparation.sample_and_split(labeled.select(*columns))
        featurizer = Featurizer.fit(sampled, preparation.vocabulary)
        featurized = featurizer.with_features(sampled)
        reader = spark.read.schema(featurized.schema)
        with files.publishing(spark, folder) as staging_path:
            featurized.write.partitionBy("split").parquet(f"{staging_path}/examples")
            featurizer.save(spark, f"{staging_path}/vocabulary")
            counts = profiling.split_sizes(reader.parquet(f"{staging_path}/examples"))
            counts.write.parquet(f"{staging_path}/counts")
        return cls(Examples(reader.parquet(f"{folder}/examples"), featurizer))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainingSet:
        featurizer = Featurizer.load(spark, f"{folder}/vocabulary")
        return cls(Examples(spark.read.parquet(f"{folder}/examples"), featurizer))

    @cached_property
    def train(self) -> Examples:
        return self.examples.where(F.col("split") == "train")

    @cached_property
    def test(self) -> Examples:
        return self.examples.where(F.col("split") == "test")
