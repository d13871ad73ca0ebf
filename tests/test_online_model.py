import numpy as np
import pytest

from linksieve.operators.online import OnlineModel
from linksieve.sources.tables import read_table
from tests import bruteforce


def test_weight_updates_match_dense_adagrad(spark, odd_data):
    model = OnlineModel.untrained(n_features=64)
    labeled = read_table(spark, odd_data, "labeled_urls").where("label IN (0, 1)")
    featurized = model.with_features(labeled.repartition(3))
    rows = featurized.collect()
    features = np.array([row.features.toArray() for row in rows])
    labels = bruteforce.label_array(rows)
    assert np.allclose(np.linalg.norm(features, axis=1), 1)

    weights = model.weights
    squared_gradients = model.squared_gradients
    for _ in range(3):
        margins = features @ weights
        gradient = features.T @ (bruteforce.sigmoid(margins) - labels)
        squared_gradients = squared_gradients + gradient**2
        weights = weights - 0.5 * gradient / np.sqrt(squared_gradients)

        metrics, model = model.test_then_learn(featurized, learning_rate=0.5)
        assert metrics["loss"] == pytest.approx(
            bruteforce.log_loss(margins, labels).sum()
        )
        assert metrics["tp"] + metrics["tn"] == np.sum((margins > 0) == labels)
        assert np.allclose(model.weights, weights)
    assert model.n_trained == 3 * len(rows)
