"""Walk-forward backtest of a naive Bayes model retrained weekly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linksieve.functions.labels import is_valid_label
from linksieve.functions.text import tokenize_url
from linksieve.functions.times import utc_week
from linksieve.operators import naive_bayes
from linksieve.operators.evaluation import confusion_counts
from linksieve.operators.skew import salted_lookup
from linksieve.operators.vocabulary import DEFAULT_RULE, VocabularyRule, is_totals_row
from linksieve.sources.files import stage

MAX_BROADCAST_ROWS = 2_000_000

# Sentinel term for the class prior, added once per row. URLs never produce an empty term.
_PRIOR_TERM = ""


def _number_weeks(df: DataFrame) -> DataFrame:
    """Return ``week_start, week_no, n_train`` per non-empty week; the date range bounds its size."""
    window = Window.orderBy("week_start")
    weeks = df.groupBy("week_start").agg(F.count("*").alias("n_rows"))
    return weeks.select(
        "week_start",
        F.row_number().over(window).alias("week_no"),
        (F.sum("n_rows").over(window) - F.col("n_rows")).alias("n_train"),
    )


def _prior_week_statistics(
    df: DataFrame, n_weeks: int, rule: VocabularyRule
) -> DataFrame:
    """For each ``week_no``, compute candidate vocabulary term statistics over all earlier weeks."""
    weekly = naive_bayes.class_statistics(
        df.where(F.col("week_no") < n_weeks), by=["week_no"]
    )
    window = Window.partitionBy("term").orderBy("week_no")
    cumulative = weekly.select(
        "term",
        *[F.sum(name).over(window).alias(name) for name in naive_bayes.COUNT_COLUMNS],
        (F.col("week_no") + 1).alias("first_week"),
        F.lead("week_no", default=n_weeks).over(window).alias("last_week"),
    )
    return (
        cumulative.where(rule.admits())
        .withColumn("week_no", F.explode(F.sequence("first_week", "last_week")))
        .drop("first_week", "last_week")
    )


def _weekly_weights(df: DataFrame, n_weeks: int, rule: VocabularyRule) -> DataFrame:
    """Return ``week_no, term, weight``: each occurrence's contribution to that week's margin."""
    models = naive_bayes.estimate_parameters(
        _prior_week_statistics(df, n_weeks, rule), rule, by=["week_no"]
    )
    prior_log_odds = F.col("log_prior_1") - F.col("log_prior_0")
    term_weight = F.col("idf") * (F.col("log_theta_1") - F.col("log_theta_0"))
    return models.select(
        "week_no",
        F.coalesce("term", F.lit(_PRIOR_TERM)).alias("term"),
        F.when(is_totals_row(), prior_log_odds).otherwise(term_weight).alias("weight"),
    )


def weekly_backtest(
    labeled: DataFrame,
    rule: VocabularyRule = DEFAULT_RULE,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return weekly confusion counts, fitting each model only on the ``n_train`` earlier rows.

    All models are derived from running sums of one weekly term count, so the number of passes is
    independent of the number of weeks. The weights are broadcast if the number of weeks times the
    vocabulary size is within ``max_broadcast_rows``; otherwise a salted join is used.
    """
    valid_rows = labeled.where(is_valid_label() & F.col("added_at").isNotNull()).select(
        "url_id", "url", "label", utc_week("added_at").alias("week_start")
    )
    weeks = stage(_number_weeks(valid_rows), "weeks")
    n_weeks = weeks.count()
    if n_weeks <= max_broadcast_rows:
        weeks = F.broadcast(weeks)
    examples = valid_rows.join(weeks.select("week_start", "week_no"), "week_start")

    weights = _weekly_weights(examples, n_weeks, rule)
    term = F.explode(F.array_prepend(tokenize_url(), _PRIOR_TERM)).alias("term")
    occurrences = examples.where(F.col("week_no") > 1).select(
        "week_no", "url_id", "label", term
    )
    if n_weeks * (rule.size + 1) <= max_broadcast_rows:
        weighted = occurrences.join(F.broadcast(weights), ["week_no", "term"])
    else:
        weighted = salted_lookup(
            occurrences, weights, ["week_no", "term"], spread_by="url_id"
        )

    prediction = (F.sum("weight") > 0).cast("int").alias("prediction")
    scored = weighted.groupBy("week_no", "url_id", "label").agg(prediction)
    return confusion_counts(scored, ["week_no"]).join(weeks, "week_no").drop("week_no")
