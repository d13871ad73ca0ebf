"""A versioned model registry and the criteria for promoting a model to serving."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession

from linksieve.operators.model import LinearModel
from linksieve.sources import files

INCUMBENT = "incumbent"


@dataclass(frozen=True)
class PromotionRule:
    """The criteria a challenger must meet on the audit set to replace the incumbent.

    It must improve AUC by more than ``min_auc_gain``. A model can rank well and still flag too few
    or too many URLs, so F1 must also drop by no more than ``max_f1_loss``.
    """

    min_auc_gain: float = 0.001
    max_f1_loss: float = 0.01

    def choose(self, audit_metrics: Sequence[Row]) -> str:
        """Select the ``model`` to serve from rows with ``audit_auc`` and ``audit_f1``."""
        challengers = {row.model: row for row in audit_metrics}
        incumbent = challengers.pop(INCUMBENT, None)
        eligible = [
            (row.audit_auc, name)
            for name, row in challengers.items()
            if incumbent is None or self._beats(row, incumbent)
        ]
        return max(eligible)[1] if eligible else INCUMBENT

    def _beats(self, challenger: Row, incumbent: Row) -> bool:
        improves_auc = challenger.audit_auc > incumbent.audit_auc + self.min_auc_gain
        return (
            improves_auc
            and challenger.audit_f1 >= incumbent.audit_f1 - self.max_f1_loss
        )


DEFAULT_PROMOTION = PromotionRule()


class ModelRegistry:
    """Models stored in ``version=<n>`` folders. The latest version is served.

    To roll back, promote an older version again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def versions(self) -> list[int]:
        return files.list_partition_numbers(self._spark, self._folder, "version")

    def folder_of(self, version: int) -> str:
        return f"{self._folder}/version={version}"

    def served_folder(self) -> str | None:
        versions = self.versions()
        return self.folder_of(versions[-1]) if versions else None

    def served(self) -> LinearModel | None:
        folder = self.served_folder()
        return LinearModel.load(self._spark, folder) if folder else None

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def load(self, version: int) -> LinearModel:
        return LinearModel.load(self._spark, self.folder_of(version))

    def promote(self, model: LinearModel, version: int | None = None) -> None:
        """Save the model as the given version, defaulting to the next one."""
        model.save(self._spark, self.folder_of(version or self.next_version()))
