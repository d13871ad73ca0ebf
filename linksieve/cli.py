"""Run the library's jobs from the command line: ``python -m linksieve <job> --help``."""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linksieve.errors import UnusableDataError
from linksieve.operators import tuning
from linksieve.operators.learners import (
    Learner,
    LinearSvm,
    LogisticRegression,
    NaiveBayes,
)
from linksieve.operators.model import LinearModel
from linksieve.operators.naive_bayes import NaiveBayesModel
from linksieve.operators.vocabulary import DEFAULT_RULE, VocabularyRule
from linksieve.plans import request_scoring, study
from linksieve.plans.holdout import run_holdout
from linksieve.plans.ingest import DeliveryStore, import_all_columns
from linksieve.plans.label_store import LabelStore
from linksieve.plans.refresh import NaiveBayesState
from linksieve.plans.registry import ModelRegistry
from linksieve.plans.rescoring import Rescoring
from linksieve.plans.retraining import Retraining, model_families
from linksieve.plans.training_set import DEFAULT_PREPARATION, Preparation, TrainingSet
from linksieve.queries import (
    bayes,
    detectors,
    features,
    linear,
    preparation,
    streams,
    traffic,
    upkeep,
)
from linksieve.sources import deliveries, files
from linksieve.sources.tables import read_table, stream_table
from linksieve.streaming.decisions import LatestDecisions
from linksieve.streaming.deliveries import DeliveryIntake
from linksieve.streaming.online import OnlineTraining
from linksieve.streaming.requests import Blocklist, HourlyFlagRate, RequestVerdicts
from linksieve.streaming.scans import DailyConfusion, DelayedVerdicts
from linksieve.streaming.vocabulary import LiveVocabulary

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]

CLASSIFIERS = {
    "logreg": LogisticRegression,
    "naive_bayes": NaiveBayes,
    "linear_svm": LinearSvm,
}

# Maps each streaming job name to its class and source tables.
TABLE_STREAMS = {
    "vocabulary": (LiveVocabulary, ["labeled_urls"]),
    "online-training": (OnlineTraining, ["labeled_urls"]),
    "decisions": (LatestDecisions, ["label_updates"]),
    "daily-confusion": (DailyConfusion, ["detector_scores"]),
    "delayed-verdicts": (DelayedVerdicts, ["detector_scores", "label_updates"]),
}
REQUEST_STREAMS = {
    "verdicts": RequestVerdicts,
    "flag-rate": HourlyFlagRate,
    "blocklist": Blocklist,
}

QUERIES = {
    name: query
    for module in (
        preparation,
        features,
        bayes,
        linear,
        detectors,
        traffic,
        upkeep,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

OPTIONS = {
    "--data": {"required": True, "help": "folder that holds the input tables"},
    "--input": {"required": True, "help": "folder of url,label CSV files"},
    "--output": {"required": True, "help": "folder to write to"},
    "--store": {
        "required": True,
        "help": "folder that the job keeps up to date from run to run",
    },
    "--model": {
        "required": True,
        "help": "a saved model, or the models folder of retrain",
    },
    "--training-set": {"required": True, "help": "folder written by the prepare job"},
    "--learner": {"choices": CLASSIFIERS, "default": "logreg"},
    "--reg-param": {
        "type": float,
        "help": "penalty strength of logistic regression and the SVM",
    },
    "--elastic-net": {
        "type": float,
        "help": "L1 share of logistic regression's penalty",
    },
    "--max-iterations": {"type": int, "help": "by default 10,000, and 10 for the SVM"},
    "--smoothing": {"type": float, "help": "what naive Bayes adds to every count"},
    "--reg-params": {"type": float, "nargs": "+", "default": tuning.REG_PARAMS},
    "--elastic-nets": {"type": float, "nargs": "+", "default": tuning.ELASTIC_NETS},
    "--folds": {"type": int, "default": DEFAULT_PREPARATION.n_folds},
    "--tune-threshold": {
        "action": "store_true",
        "help": "flag from the margin with the best F1",
    },
    "--escaped-backslashes": {
        "action": "store_true",
        "help": "quoted fields double backslashes",
    },
    "--models": {"required": True, "help": "the models folder of retrain"},
    "--logreg-only": {
        "action": "store_true",
        "help": "leave out naive Bayes and the SVM",
    },
    "--benign-rate": {
        "type": float,
        "help": "share of benign rows to keep; by default the malicious share of all rows",
    },
    "--train-share": {"type": float, "default": DEFAULT_PREPARATION.train_share},
    "--seed": {"type": int, "default": DEFAULT_PREPARATION.seed},
    "--vocabulary-size": {"type": int, "default": DEFAULT_RULE.size},
    "--min-doc-freq": {"type": int, "default": DEFAULT_RULE.min_doc_freq},
    "--every": {
        "help": "keep running at this interval, like '1 minute'; else stop when caught up"
    },
    "--save-to": {"help": "write the whole result here as Parquet"},
    "table_stream": {"choices": TABLE_STREAMS},
    "request_stream": {"choices": REQUEST_STREAMS},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}


def _build_preparation(args: Arguments, key: str) -> Preparation:
    rule = VocabularyRule(args.vocabulary_size, args.min_doc_freq)
    return Preparation(key, args.benign_rate, args.train_share, args.seed, rule)


def _build_classifier(args: Arguments, name: str) -> Learner:
    """Build the named classifier, overriding its defaults with any command-line options."""
    params = {
        field.name: vars(args).get(field.name)
        for field in dataclasses.fields(CLASSIFIERS[name])
    }
    return CLASSIFIERS[name](
        **{key: value for key, value in params.items() if value is not None}
    )


def _build_param_grid(args: Arguments) -> Sequence[LogisticRegression]:
    max_iterations = _build_classifier(args, "logreg").max_iterations
    return tuning.penalty_grid(args.reg_params, args.elastic_nets, max_iterations)


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare classifiers on a folder of labeled CSV files."""
    run_study = (
        study.logreg_tuning_study if args.logreg_only else study.four_model_study
    )
    names = study.LOGREG_MODELS if args.logreg_only else study.ALL_MODELS
    models = {
        name: (
            [_build_classifier(args, name)]
            if name in CLASSIFIERS
            else _build_param_grid(args)
        )
        for name in names
    }
    config = dataclasses.replace(
        _build_preparation(args, key="url"), n_folds=args.folds
    )
    return run_study(spark, args.input, args.output, config, models)


def _prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Undersample, featurize and split the labeled URLs."""
    labeled_df = read_table(spark, args.data, "labeled_urls")
    TrainingSet.prepare(labeled_df, args.output, _build_preparation(args, key="url_id"))
    return spark.read.parquet(f"{args.output}/counts")


def _holdout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and test one classifier on a prepared training set."""
    training_set = TrainingSet.load(spark, args.training_set)
    run_holdout(training_set, _build_classifier(args, args.learner), args.output)
    return spark.read.parquet(f"{args.output}/report")


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cross-validate logistic regression and save the best model to <output>/model."""
    labeled_df = read_table(spark, args.data, "labeled_urls")
    files.require_absent(spark, f"{args.output}/model")
    search = tuning.search_penalties(
        labeled_df,
        "url_id",
        f"{args.output}/search",
        _build_param_grid(args),
        args.folds,
        args.tune_threshold,
    )
    search.model.save(spark, f"{args.output}/model")
    return tuning.search_table(spark, search)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit a classifier on all labeled URLs and save it."""
    labeled_df = read_table(spark, args.data, "labeled_urls")
    learner = _build_classifier(args, args.learner)
    request_scoring.train_model(labeled_df, learner, args.output, args.tune_threshold)


def _resolve_model_dir(spark: SparkSession, args: Arguments) -> str:
    return ModelRegistry(spark, args.model).served_folder() or args.model


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score the request log with a saved model and write the results partitioned by day."""
    requests_df = read_table(spark, args.data, "url_requests")
    request_scoring.score_requests(
        requests_df, _resolve_model_dir(spark, args), args.output
    )


def _rescore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the request log with the last two model versions, and list where they differ."""
    job = Rescoring(spark, args.output, ModelRegistry(spark, args.models))
    job.catch_up(read_table(spark, args.data, "url_requests"))
    return job.changed_urls().orderBy("n_requests", ascending=False)


def _import_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import CSV files with different headers into one table, inferring every column's type."""
    return import_all_columns(spark, args.input, args.output, args.escaped_backslashes)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest new lines from delivered CSV files and quarantine invalid ones."""
    store = DeliveryStore(spark, args.store)
    store.load(deliveries.read_lines(spark, args.input))
    return store.lines().groupBy("status").count()


def _apply_label_updates(spark: SparkSession, args: Arguments) -> LabelStore:
    label_store = LabelStore(spark, f"{args.store}/labels")
    label_store.import_rows(read_table(spark, args.data, "labeled_urls"))
    label_store.merge(read_table(spark, args.data, "label_updates"))
    return label_store


def _merge_labels(spark: SparkSession, args: Arguments) -> None:
    """Merge label updates into the label store."""
    _apply_label_updates(spark, args)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge label updates, update the stored naive Bayes counts and save the resulting model."""
    state = NaiveBayesState(spark, f"{args.store}/naive_bayes")
    state.catch_up(_apply_label_updates(spark, args))
    NaiveBayesModel.from_estimates(state.estimates()).as_linear().save(
        spark, args.output
    )


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest new data, tune all classifiers, and promote the best if it passes the audit."""
    job = Retraining(spark, args.store)
    tables = ("labeled_urls", "label_updates", "url_csv_lines")
    job.take_in(*[read_table(spark, args.data, table) for table in tables])
    return job.retrain(
        read_table(spark, args.data, "audit_urls"),
        model_families(_build_param_grid(args)),
        n_folds=args.folds,
        tuned_thresholds=args.tune_threshold,
    )


def _follow_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV files as they arrive."""
    job = DeliveryIntake(spark, args.store)
    job.start(
        deliveries.stream_lines(spark, args.input), every=args.every
    ).awaitTermination()
    return job.read()


def _follow_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score requests as they arrive, using the model pinned on the job's first run."""
    load_model = partial(LinearModel.load, spark, _resolve_model_dir(spark, args))
    model = LinearModel.pinned(spark, f"{args.store}/model", load_model)
    job = REQUEST_STREAMS[args.request_stream](spark, args.store, model)
    job.start(
        stream_table(spark, args.data, "url_requests"), every=args.every
    ).awaitTermination()
    return job.read()


def _follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update a result as labeled URLs, label updates or scans arrive."""
    job_class, tables = TABLE_STREAMS[args.table_stream]
    job = job_class(spark, args.store)
    sources = [stream_table(spark, args.data, table) for table in tables]
    job.start(*sources, every=args.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query over the input tables."""
    result_df = QUERIES[args.query](spark, args.data)
    if not args.save_to:
        return result_df
    files.write_table(result_df, args.save_to)
    return spark.read.parquet(args.save_to)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linksieve", description="Classify malicious URLs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Job, *options: str) -> None:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(option, **OPTIONS[option])

    prep_opts = (
        "--benign-rate",
        "--train-share",
        "--seed",
        "--vocabulary-size",
        "--min-doc-freq",
    )
    model_opts = ("--reg-param", "--elastic-net", "--smoothing", "--max-iterations")
    search_opts = ("--reg-params", "--elastic-nets", "--folds")
    tuning_opts = (*search_opts, "--max-iterations", "--tune-threshold")
    add_command(
        "study",
        _study,
        "--input",
        "--output",
        "--logreg-only",
        *prep_opts,
        *model_opts,
        *search_opts,
    )
    add_command("prepare", _prepare, "--data", "--output", *prep_opts)
    add_command(
        "holdout", _holdout, "--training-set", "--learner", "--output", *model_opts
    )
    add_command("tune", _tune, "--data", "--output", *tuning_opts)
    add_command(
        "train",
        _train,
        "--data",
        "--learner",
        "--output",
        *model_opts,
        "--tune-threshold",
    )
    add_command("score", _score, "--data", "--model", "--output")
    add_command("rescore", _rescore, "--data", "--models", "--output")
    add_command(
        "import-csv", _import_csv, "--input", "--output", "--escaped-backslashes"
    )
    add_command("ingest", _ingest, "--input", "--store")
    add_command("merge-labels", _merge_labels, "--data", "--store")
    add_command("refresh", _refresh, "--data", "--store", "--output")
    add_command("retrain", _retrain, "--data", "--store", *tuning_opts)
    stream_opts = ("--store", "--every")
    add_command("follow-files", _follow_files, "--input", *stream_opts)
    add_command(
        "follow-requests",
        _follow_requests,
        "request_stream",
        "--data",
        "--model",
        *stream_opts,
    )
    add_command("follow", _follow, "table_stream", "--data", *stream_opts)
    add_command("query", _query, "query", "--data", "--save-to")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its summary, and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("linksieve").getOrCreate()
    try:
        summary_df = args.job(spark, args)
    except (
        UnusableDataError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"linksieve: {error}", file=sys.stderr)
        return 1
    if summary_df is not None:
        summary_df.show(truncate=80)
    return 0
