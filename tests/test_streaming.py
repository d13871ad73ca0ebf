"""Test that streaming jobs produce correct results across micro-batches, crashes and replays."""

import os
import shutil
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from linksieve.operators.naive_bayes import NaiveBayesModel
from linksieve.operators.vocabulary import VocabularyRule
from linksieve.queries import streams, streams_sql
from linksieve.sources import files
from linksieve.sources.deliveries import stream_lines
from linksieve.sources.tables import (
    BYTES_PER_BATCH_SETTING,
    read_table,
    stream_table,
    table_path,
)
from linksieve.streaming.decisions import LatestDecisions
from linksieve.streaming.deliveries import DeliveryIntake
from linksieve.streaming.job import STATE_SETTINGS
from linksieve.streaming.online import OnlineTraining, StepSize
from linksieve.streaming.requests import Blocklist, HourlyFlagRate, RequestVerdicts
from linksieve.streaming.scans import DailyConfusion, DelayedVerdicts
from linksieve.streaming.vocabulary import LiveVocabulary
from tests import bruteforce, odd_rows
from tests.compare import assert_same_rows, load_rows, run_sql


class IncrementalFileSource:
    """A streaming test source that appends Parquet files to its tables one at a time."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder

    def add(self, table, rows):
        table_dir = self._folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def add_quarter(self, data_dir, tables, quarter):
        for table in tables:
            rows = pq.read_table(table_path(data_dir, table))
            self.add(table, rows.take(np.array_split(np.arange(len(rows)), 4)[quarter]))

    def streams(self, *tables):
        return [stream_table(self._spark, str(self._folder), table) for table in tables]


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def arrivals(spark, tmp_path):
    return IncrementalFileSource(spark, tmp_path / "data")


@pytest.fixture(scope="module")
def model(spark, odd_data):
    return NaiveBayesModel.fit(read_table(spark, odd_data, "labeled_urls")).as_linear()


def crash_before_commit(job, *sources):
    """Fail the job after a micro-batch is written but before Spark commits it."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    job.store = store_and_crash
    with pytest.raises(Exception, match="simulated crash"):
        job.catch_up(*sources)


def run_with_crashes(create_job, data_dir, tables, source, crash):
    """Process four batches, crashing before the second is written and right after the third is."""
    source.add_quarter(data_dir, tables, 0)
    create_job().catch_up(*source.streams(*tables))
    source.add_quarter(data_dir, tables, 1)
    with crash(files, "publish"):
        create_job().catch_up(*source.streams(*tables))
    create_job().catch_up(*source.streams(*tables))
    source.add_quarter(data_dir, tables, 2)
    crash_before_commit(create_job(), *source.streams(*tables))
    source.add_quarter(data_dir, tables, 3)
    return create_job().catch_up(*source.streams(*tables))


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        pytest.param(RequestVerdicts, streams_sql.REQUEST_VERDICTS, id="verdicts"),
        pytest.param(HourlyFlagRate, streams_sql.HOURLY_FLAG_RATE, id="flag rate"),
        pytest.param(Blocklist, streams_sql.BLOCKLIST, id="blocklist"),
    ],
)
def test_request_jobs_recover_from_crashes(
    spark, odd_data, tmp_path, arrivals, crash, model, job_class, statement
):
    def create_job():
        return job_class(spark, f"{tmp_path}/job", model)

    result = run_with_crashes(create_job, odd_data, ["url_requests"], arrivals, crash)
    assert_same_rows(result, run_sql(statement, odd_data))


@pytest.mark.parametrize(
    ("job_class", "tables", "statement"),
    [
        (LiveVocabulary, ["labeled_urls"], streams_sql.VOCABULARY_WITH_IDF),
        (LatestDecisions, ["label_updates"], streams_sql.LATEST_DECISIONS),
        (DailyConfusion, ["detector_scores"], streams_sql.DAILY_CONFUSION),
        (
            DelayedVerdicts,
            ["detector_scores", "label_updates"],
            streams_sql.DELAYED_VERDICTS,
        ),
    ],
    ids=["vocabulary", "decisions", "daily confusion", "delayed verdicts"],
)
def test_table_jobs_recover_from_crashes(
    spark, odd_data, tmp_path, arrivals, crash, job_class, tables, statement
):
    def create_job():
        return job_class(spark, f"{tmp_path}/job")

    result = run_with_crashes(create_job, odd_data, tables, arrivals, crash)
    assert_same_rows(result, run_sql(statement, odd_data))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_backlog_is_processed_in_multiple_batches(
    spark, odd_data, tmp_path, arrivals, model, settings
):
    for quarter in (3, 1, 2, 0):
        arrivals.add_quarter(odd_data, ["url_requests"], quarter)
    settings(BYTES_PER_BATCH_SETTING, "1")
    job = Blocklist(spark, f"{tmp_path}/job", model)
    query = job.start(*arrivals.streams("url_requests"), every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 4
    assert_same_rows(job.read(), run_sql(streams_sql.BLOCKLIST, odd_data))


def test_start_raises_when_output_exists_without_checkpoint(spark, odd_data, tmp_path):
    scans = stream_table(spark, odd_data, "detector_scores")
    DailyConfusion(spark, f"{tmp_path}/job").catch_up(scans)
    shutil.copytree(tmp_path / "job" / "days", tmp_path / "copy" / "days")
    with pytest.raises(FileNotFoundError, match="checkpoint is missing"):
        DailyConfusion(spark, f"{tmp_path}/copy").start(scans)


def test_watermark_evicts_request_deduplication_state(spark, tmp_path, arrivals, model):
    job = RequestVerdicts(spark, f"{tmp_path}/job", model, copies_within="2 days")
    n_evicted = 0
    for days in ([0, 1], [1, 2], [2, 10]):
        rows = [
            (day, "a.example", 1, None, odd_rows.START_TIME + timedelta(days=day))
            for day in days
        ]
        arrivals.add("url_requests", odd_rows.table("url_requests", rows))
        query = job.start(*arrivals.streams("url_requests"))
        query.awaitTermination()
        n_evicted += sum(
            batch.stateOperators[0].numRowsRemoved for batch in query.recentProgress
        )
    assert sorted(row.request_id for row in job.read().collect()) == [0, 1, 2, 10]
    assert n_evicted == 3


def test_evicted_term_can_reenter_vocabulary(spark, tmp_path, arrivals):
    job = LiveVocabulary(
        spark, f"{tmp_path}/job", VocabularyRule(size=1, min_doc_freq=2)
    )
    for urls, expected in [
        (["a", "b/b"], []),
        (["a"], [("a", 2, 2)]),
        (["b"], [("b", 3, 2)]),
        (["c"], [("b", 3, 2)]),
        (["a"], [("a", 3, 3)]),
    ]:
        arrivals.add("labeled_urls", odd_rows.labeled_urls([(url, 0) for url in urls]))
        vocabulary = job.catch_up(*arrivals.streams("labeled_urls"))
        assert vocabulary.select("term", "term_count", "doc_freq").collect() == expected


def test_new_files_are_ingested_exactly_once(spark, tmp_path, crash, settings):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    settings("spark.sql.files.maxPartitionBytes", "1000")

    def create_job():
        return DeliveryIntake(spark, f"{tmp_path}/job")

    # The rejected lines are synthetic test data.
    (input_dir / "a.csv").write_text(
        "url,label\n" + "a.example,1\n" * 300 + '\t\n"open,1\nurl,label\n'
    )
    create_job().catch_up(stream_lines(spark, str(input_dir)))
    (input_dir / "b.csv").write_text("url,label\nb.example,0\n")
    old_mtime = odd_rows.START_TIME.replace(year=2001).timestamp()
    os.utime(input_dir / "b.csv", (old_mtime, old_mtime))
    with crash(files, "publish", after=1):
        create_job().catch_up(stream_lines(spark, str(input_dir)))
    crash_before_commit(create_job(), stream_lines(spark, str(input_dir)))
    (input_dir / "header_only.csv").write_text("url,label\n")
    counts = create_job().catch_up(stream_lines(spark, str(input_dir)))

    assert sorted(counts.collect()) == [("a.csv", 300, 0, 2), ("b.csv", 0, 1, 0)]
    assert create_job().records.accepted().count() == 301
    assert sorted(create_job().records.quarantine().collect()) == [
        ("a.csv", "", 303, "malformed", '"open,1'),
        ("a.csv", "", 304, "bad_label", "url,label"),
    ]


def test_online_training_evaluates_each_minibatch_before_fitting(spark, small_data):
    steps = streams.stream_online_logreg(spark, small_data).orderBy("step").toPandas()
    labels = bruteforce.label_array(
        bruteforce.filter_valid_labels(load_rows(small_data, "labeled_urls"))
    )
    assert steps.n_tested.sum() == len(labels)
    assert list(steps.n_trained) == list(steps.n_tested.cumsum() - steps.n_tested)
    assert steps.first_day.is_monotonic_increasing
    assert steps.log_loss.iloc[0] == pytest.approx(np.log(2))
    assert steps.log_loss.iloc[-1] < 0.35
    assert steps.accuracy.iloc[-1] > 1 - labels.mean() + 0.05


def test_online_training_uses_full_minibatches_with_null_timestamps(
    spark, odd_data, tmp_path
):
    labeled = stream_table(spark, odd_data, "labeled_urls")
    null_timestamp_df = labeled.withColumn("added_at", F.lit(None).cast("timestamp"))
    rows_per_step = (
        len(bruteforce.filter_valid_labels(load_rows(odd_data, "labeled_urls"))) // 4
        + 1
    )
    job = OnlineTraining(spark, str(tmp_path), StepSize(rows_per_step, rows_per_step))
    steps = job.catch_up(null_timestamp_df).orderBy("step").toPandas()
    assert list(steps.first_day) == [None] * 4
    assert list(steps.n_tested) == pytest.approx([steps.n_tested.mean()] * 4, rel=0.3)
    assert steps.accuracy.iloc[-1] > 0.7


def test_online_training_resumes_from_saved_model(
    spark, odd_data, tmp_path, arrivals, crash
):
    rows_per_step = len(load_rows(odd_data, "labeled_urls")) // 8 + 1

    def create_job(name="crashing"):
        return OnlineTraining(
            spark, f"{tmp_path}/{name}", StepSize(rows_per_step, rows_per_step)
        )

    steps = run_with_crashes(create_job, odd_data, ["labeled_urls"], arrivals, crash)
    baseline_source = IncrementalFileSource(spark, tmp_path / "calm_data")
    for quarter in range(4):
        baseline_source.add_quarter(odd_data, ["labeled_urls"], quarter)
        create_job("calm").catch_up(*baseline_source.streams("labeled_urls"))
    assert_same_rows(steps, create_job("calm").read())
    assert np.allclose(create_job().model().weights, create_job("calm").model().weights)

    audit = read_table(spark, odd_data, "audit_urls").where("label IN (0, 1)")
    scored = create_job().model().score(audit).toPandas()
    assert (scored.label == scored.prediction).mean() > 0.75


def test_minibatch_size_grows_with_trained_rows_up_to_max():
    size = StepSize(min_rows=10, max_rows=40, growth=1.0)
    assert list(size.first_rows(n_trained=0, n_rows=150)) == [0, 10, 20, 40, 80, 120]
    assert list(size.first_rows(n_trained=30, n_rows=71)) == [0, 30, 70]


def test_online_training_does_not_depend_on_core_count(
    spark, odd_data, tmp_path, arrivals, monkeypatch
):
    for quarter in range(4):
        arrivals.add_quarter(odd_data, ["labeled_urls"], quarter)
    jobs = {
        n_cores: OnlineTraining(spark, f"{tmp_path}/{n_cores}") for n_cores in (1, 1000)
    }
    for n_cores, job in jobs.items():
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        (labeled,) = arrivals.streams("labeled_urls")
        job.catch_up(labeled.repartition(min(n_cores, 7)))
    assert_same_rows(jobs[1].read(), jobs[1000].read())
    assert np.allclose(jobs[1].model().weights, jobs[1000].model().weights)


@pytest.fixture
def visited(monkeypatch):
    """Record every directory that is listed or read as Parquet."""
    accessed_paths = []
    original_children = files.children
    original_parquet = DataFrameReader.parquet

    def spy_on_children(spark, folder):
        accessed_paths.append(folder)
        return original_children(spark, folder)

    def spy_on_parquet(reader, *paths, **options):
        accessed_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(files, "children", spy_on_children)
    monkeypatch.setattr(DataFrameReader, "parquet", spy_on_parquet)
    return accessed_paths


def test_blocklist_reads_stored_data_only_during_compaction(
    spark, tmp_path, model, visited
):
    job = Blocklist(spark, str(tmp_path), model)
    access_counts = []
    batch_df = spark.sql(
        "SELECT 'a.example' AS url, 'request' AS kind, now() AS requested_at"
    )
    for batch_id in range(41):
        visited.clear()
        job.store(batch_df, batch_id)
        access_counts.append(len(visited))
    assert access_counts == [0] + ([0] * 7 + [8]) * 5
    assert job.read().select("url", "n_requests").collect() == [("a.example", 41)]


def test_late_label_lookup_prunes_history_partitions(spark, tmp_path, visited):
    job = DelayedVerdicts(spark, str(tmp_path))

    def build_events(scans=(), updates=()):
        tables = odd_rows.table("detector_scores", scans), odd_rows.table(
            "label_updates", updates
        )
        return job.transform(*map(spark.createDataFrame, tables))

    weeks = [odd_rows.START_TIME + timedelta(weeks=week) for week in range(41)]
    for batch_id, scanned_at in enumerate(weeks):
        job._history.append(
            build_events(scans=[(batch_id, 1, "alder", 1, 0.5, 1, scanned_at)]),
            batch_id,
        )
    visited.clear()
    job.store(
        build_events(updates=[(7, 1, "set", "a.example", 1, weeks[4], weeks[40])]), 41
    )

    history_paths = [
        path.partition("/history/")[2] for path in visited if "/history/" in path
    ]
    assert sum("partition=" in path for path in history_paths) == 2
    assert len(history_paths) == 10
    assert sorted(row.scan_id for row in job.read().collect()) == [3, 4]
