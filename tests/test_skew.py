import pytest
from pyspark.sql import functions as F

from linksieve.operators import skew
from linksieve.operators.backtest import weekly_backtest
from linksieve.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def plain_shuffles(settings):
    """Disable auto-broadcast and AQE to force shuffle joins without built-in skew handling."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "32")


def create_skewed_df(spark, id_col, hot_key):
    """Return 6,000 rows, a third keyed by ``hot_key`` and the rest by their row ID."""
    return spark.range(6000).selectExpr(
        f"id AS {id_col}", f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    skewed_df = create_skewed_df(spark, "id", hot_key)
    lookup_df = spark.range(3000).selectExpr("CAST(id AS INT) AS key", "-id AS value")
    unsalted_df = skewed_df.join(lookup_df, "key", "left")
    salted_df = skew.salted_lookup(skewed_df, lookup_df, ["key"], "id")
    assert_same_rows(salted_df, unsalted_df)
    assert get_max_partition_fraction(unsalted_df) > 1 / 3
    assert get_max_partition_fraction(salted_df) < 0.12


def test_salted_join_distributes_hot_keys_from_either_side(spark):
    left = create_skewed_df(spark, "a", 7)
    right = create_skewed_df(spark, "b", 8)
    salted_df = skew.salted_join(left, right, ["key"], "a", "b")
    assert_same_rows(salted_df, left.join(right, "key"))
    assert get_max_partition_fraction(salted_df) < 0.12


def test_salted_join_emits_each_match_once_when_key_is_hot_on_both_sides(spark):
    left = create_skewed_df(spark, "a", 7).where("a < 300")
    right = create_skewed_df(spark, "b", 7).where("b < 300")
    assert_same_rows(
        skew.salted_join(left, right, ["key"], "a", "b"), left.join(right, "key")
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(spark, settings, k):
    settings("spark.sql.shuffle.partitions", "70")
    df = spark.range(200_000).selectExpr("id", "IF(id < 2, 'small', NULL) AS name")
    top_k_df = skew.top_k_per_group(df, [F.desc("id")], k, ["name"])
    expected = {(200_000 - row_no, None, row_no) for row_no in range(1, k + 1)}
    assert set(top_k_df.collect()) == expected | {(1, "small", 1), (0, "small", 2)}


def test_backtest_results_match_when_models_exceed_broadcast_limit(spark, odd_data):
    labeled = read_table(spark, odd_data, "labeled_urls")
    assert_same_rows(
        weekly_backtest(labeled, max_broadcast_rows=0), weekly_backtest(labeled)
    )
