"""Train, serve and monitor attack detectors for a water plant's sensor records.

A source or target is a folder or kafka://HOST:PORT/TOPIC. A sink is a folder or
kafka://HOST:PORT/NORMAL_TOPIC,ANOMALY_TOPIC[,QUARANTINE_TOPIC].
"""

import inspect
import logging
import signal
import warnings
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from weirwatch import defaults
from weirwatch.functions.values import ANOMALY, NORMAL, QUARANTINE
from weirwatch.models.base import DamagedModelWarning, Model
from weirwatch.models.network import NULL_FILL, ScaledNetwork
from weirwatch.models.scaler import EPSILON
from weirwatch.models.store import KINDS, MODEL_NAMES, load_model, load_models
from weirwatch.operators import batches, replay, resources
from weirwatch.plans import catalog
from weirwatch.session import build_session
from weirwatch.sources.metric_log import MetricLog
from weirwatch.sources.resource_log import read_samples
from weirwatch.sources.small import create_small_dataframe
from weirwatch.sources.tables import RUNS
from weirwatch.sources.versions import read_current_table
from weirwatch.streaming import monitors, producer, routing
from weirwatch.streaming.detector import Detector, Routing
from weirwatch.streaming.kafka import KafkaSink, KafkaSource, KafkaTarget
from weirwatch.streaming.sinks import FolderSink, Sink
from weirwatch.streaming.sources import FolderSource, Source
from weirwatch.training import jobs, per_dataset
from weirwatch.training.classifiers import CLASSIFIERS
from weirwatch.training.descent import NetworkRecipe

MODEL_CONFIGS = CLASSIFIERS | {"network": NetworkRecipe}
# Training hyperparameters. Each model type accepts only those in its config's signature.
MODEL_SETTINGS = {
    "max_iterations": (int, "most iterations of the solver"),
    "penalty": (float, "strength of the elastic net"),
    "l1_share": (float, "share of the penalty that is L1"),
    "trees": (int, "number of trees"),
    "max_depth": (int, "depth of a tree"),
    "bins": (int, "bins per feature among which trees split"),
    "learning_rate": (float, "size of a step"),
    "epochs": (int, "passes over the records"),
    "batch_rows": (int, "records per step"),
    "shards": (int, "tasks that share each batch"),
    "batches_per_average": (int, "most steps between two averagings of the shards"),
}
ROUTINGS = {
    "verdict": routing.by_verdict,
    "quarantine": routing.with_quarantine,
    "first-copies": routing.first_copies,
}
PER_RUN = "model-per-run"
# Monitor name -> (factory, number of models required).
UNWINDOWED_MONITORS = {
    "running-scaler": (monitors.running_scaler, 0),
    "confusion": (monitors.live_confusion, 1),
    "scenario-status": (monitors.scenario_status, 1),
}
WINDOWED_MONITORS = {
    "rate-series": (monitors.rate_series, 1),
    "episodes": (monitors.alert_episodes, 1),
    "shadow": (monitors.shadow_quality, 2),
}
MONITORS = UNWINDOWED_MONITORS | WINDOWED_MONITORS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("weirwatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"weirwatch {options.command}"
    )
    # Raise this warning as an error, since it is easy to miss in terminal or scheduler logs.
    with warnings.catch_warnings(action="error", category=DamagedModelWarning):
        options.run(spark, options)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model on CSV files, evaluate it, and save the model and report."""
    paths = (options.dataset, options.model, options.report)
    data_settings = jobs.DataSettings(
        options.test_share, options.seed, options.own_columns
    )
    if options.kind in CLASSIFIERS:
        scored_df = jobs.train_classifier(
            spark, _build_model_config(options), *paths, data_settings
        )
    else:
        scored_df = jobs.train_network(
            spark, *paths, _build_model_config(options), data_settings
        )
    if scored_df.isEmpty():
        raise SystemExit(f"{options.dataset} has no usable records.")


def train_each(spark: SparkSession, options: Namespace) -> None:
    """Train one model per CSV schema, using that schema's columns."""
    data_settings = jobs.DataSettings(options.test_share, options.seed)
    per_dataset.train_each_dataset(
        spark,
        options.dataset,
        options.output,
        _build_model_config(options),
        data_settings,
    )
    read_current_table(spark, f"{options.output}/datasets").orderBy("dataset_id").show()


def detect(spark: SparkSession, options: Namespace) -> None:
    """Score a message stream, route its records to sinks, and log each batch."""
    job = Detector(
        routing=_build_routing(spark, options),
        source=_build_source(options),
        sink=_build_sink(options),
        metric_log=MetricLog(options.log),
        checkpoint=options.checkpoint,
        trigger_seconds=options.trigger_seconds,
    )
    with _stop_on_signal() as stop_event:
        job.run(spark, options.drain, stop_event)


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Maintain running metrics for a message stream in a persisted table."""
    metrics_factory, model_count = MONITORS[options.figures]
    if len(options.model) != model_count:
        raise SystemExit(f"{options.figures} takes --model {model_count} time(s).")
    if options.max_lateness:
        if options.figures not in WINDOWED_MONITORS:
            raise SystemExit(
                f"{options.figures} has no windows that --max-lateness could close."
            )
        metrics_factory = partial(metrics_factory, max_lateness=options.max_lateness)
    job = monitors.Monitor(
        figures=metrics_factory(
            *(load_model(spark, model_path, kind) for kind, model_path in options.model)
        ),
        source=_build_source(options),
        location=options.table,
        checkpoint=options.checkpoint,
        trigger_seconds=options.trigger_seconds,
    )
    with _stop_on_signal() as stop_event:
        job.run(spark, options.drain, stop_event)
    job.read(spark).show(truncate=False)


def load_test(spark: SparkSession, options: Namespace) -> None:
    """Replay CSV files as rate-limited JSON messages from parallel producers."""
    if kafka_address := _parse_kafka_address(options.target):
        target = KafkaTarget(
            *kafka_address, options.linger_ms, options.batch_kb, options.acks
        )
    else:
        target = producer.FolderTarget.continuing(spark, options.target, options.run_id)
    load_kwargs = _get_provided_options(
        options, "producers", "total", "rate", "own_columns"
    )
    with _stop_on_signal() as stop_event:
        pacing_kwargs = {"wait": not options.no_wait, "stop": stop_event}
        producer.run_load_test(
            spark, options.dataset, target, **load_kwargs, **pacing_kwargs
        )


def summarize(spark: SparkSession, options: Namespace) -> None:
    """Show the throughput, latency, CPU and memory of one run from its CSV logs."""
    metrics_df = MetricLog(options.log).read(spark).withColumn("run_id", lit(0))
    batches.summarize_runs(batches.get_non_empty_batches(metrics_df)).drop(
        "run_id"
    ).show(vertical=True)
    if options.resource_log:
        cores_df = create_small_dataframe(
            spark, [(0, options.cores)], "run_id bigint, cores int"
        )
        usage_df = resources.summarize_runs(
            read_samples(spark, options.resource_log), cores_df
        )
        usage_df.drop("run_id").show(vertical=True)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a folder of plant tables."""
    query_fn = catalog.discover_queries()[options.name]
    if options.workspace:
        if not catalog.takes_workspace(query_fn):
            raise SystemExit(
                f"{options.name} keeps no files, so it takes no --workspace."
            )
        query_fn = partial(query_fn, workspace=options.workspace)
    result_df = query_fn(spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weirwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, add_arguments in (
        (train, _train_arguments),
        (train_each, _train_each_arguments),
        (detect, _detect_arguments),
        (monitor, _monitor_arguments),
        (load_test, _load_test_arguments),
        (summarize, _summarize_arguments),
        (query, _query_arguments),
    ):
        command = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(run=handler)
        add_arguments(command)
    return parser


def _train_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add("kind", choices=MODEL_NAMES)
    add(
        "--dataset",
        required=True,
        help="CSV file, folder or glob, or a .parquet table of lines",
    )
    add("--model", required=True, help="location whose model is replaced")
    add("--report", required=True, help="location whose report is replaced")
    add(
        "--own-columns",
        action="store_true",
        help="take the features from the dataset's header",
    )
    _add_fit_arguments(command)


def _train_each_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add("kind", choices=MODEL_NAMES, nargs="?", default="network")
    add(
        "--dataset",
        required=True,
        help="CSV file, folder or glob, or a .parquet table of lines",
    )
    add("--output", required=True, help="folder for the models and their reports")
    _add_fit_arguments(command)


def _add_fit_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--test-share",
        type=float,
        default=defaults.TEST_FRACTION,
        help="share that is held out",
    )
    add("--seed", type=int, default=defaults.SEED, help="seed of the split and the fit")
    for name, (arg_type, help_text) in MODEL_SETTINGS.items():
        model_defaults = (
            f"{parameters[name].default} for {model_name}"
            for model_name, config_factory in MODEL_CONFIGS.items()
            if name in (parameters := inspect.signature(config_factory).parameters)
        )
        add(
            _to_flag(name),
            type=arg_type,
            help=f"{help_text}; if unset, {', '.join(model_defaults)}",
        )


def _detect_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--model",
        required=True,
        nargs=2,
        metavar=("KIND", "LOCATION"),
        help=" | ".join(KINDS),
    )
    add("--sink", required=True, help="folder or topics for the routed records")
    add("--compression", default="none", help="codec of a folder sink's files")
    add("--log", required=True, help="CSV file that gets a line per batch")
    add(
        "--routing",
        choices=[*ROUTINGS, PER_RUN],
        default="verdict",
        help="which records go where",
    )
    add(
        "--threshold",
        type=float,
        help="probability from which on to alarm, if not one half",
    )
    add(
        "--null-fill",
        type=float,
        default=NULL_FILL,
        help="what a network takes for a null",
    )
    add(
        "--epsilon",
        type=float,
        default=EPSILON,
        help="what a network adds to each deviation",
    )
    add(
        "--runs-dir",
        help=f"for {PER_RUN}: folder of the run list; KIND is then the default model",
    )
    _add_stream_arguments(command)


def _monitor_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add("figures", choices=MONITORS)
    add("--model", action="append", default=[], nargs=2, metavar=("KIND", "LOCATION"))
    add("--table", required=True, help="folder of the stored figures")
    add(
        "--max-lateness",
        help="close windows after this long, such as '6 hours'; else never",
    )
    _add_stream_arguments(command)


def _add_stream_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add("--source", required=True, help="folder or topic of messages")
    add(
        "--checkpoint",
        required=True,
        help="folder in which this job alone keeps its progress",
    )
    add(
        "--trigger-seconds",
        type=float,
        default=defaults.TRIGGER_SECONDS,
        help="batch interval",
    )
    add(
        "--max-messages",
        type=int,
        default=defaults.MAX_BATCH_MESSAGES,
        help="cap per batch",
    )
    add("--min-partitions", type=int, help="tasks to deal each batch out to")
    add(
        "--start",
        choices=["earliest", "latest"],
        help="if unset, latest for topics only",
    )
    add("--fail-on-data-loss", action="store_true", help="fail if offsets are missing")
    add(
        "--skip-missing-files",
        action="store_true",
        help="go on if an unread file vanishes",
    )
    add("--run-id", type=int, default=0, help="the run that a topic belongs to")
    add("--drain", action="store_true", help="stop once the source is worked off")


def _load_test_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--dataset",
        required=True,
        help="CSV file, folder or glob, or a .parquet table of lines",
    )
    add("--target", required=True, help="folder or topic to send to")
    add(
        "--run-id",
        type=int,
        default=0,
        help="the run that a folder's new messages belong to",
    )
    add("--producers", type=int, default=replay.PRODUCERS, help="parallel producers")
    add(
        "--total",
        type=int,
        default=producer.MESSAGES_PER_PRODUCER,
        help="messages per producer",
    )
    add(
        "--rate",
        type=int,
        default=replay.MESSAGES_PER_SECOND,
        help="per producer and second",
    )
    add("--linger-ms", type=int, default=defaults.LINGER_MS, help="Kafka's linger.ms")
    add("--batch-kb", type=int, default=defaults.BATCH_KB, help="Kafka's batch.size")
    add(
        "--acks",
        choices=["0", "1", "all", "-1"],
        default=defaults.ACKS,
        help="Kafka's acks",
    )
    add(
        "--own-columns",
        action="store_true",
        help="take the keys from the dataset's header",
    )
    add("--no-wait", action="store_true", help="send everything at once")


def _summarize_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add("--log", required=True, help="a detector's CSV metric log")
    add("--resource-log", help="CSV samples of the detector's process")
    add("--cores", type=int, help="cores of the detector's machine")


def _query_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "name",
        choices=sorted(catalog.discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add("--data-dir", required=True, help="folder of the plant's Parquet tables")
    add(
        "--workspace",
        help="folder for the query's checkpoint, stored tables, models and reports",
    )
    add(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_provided_options(options: Namespace, *names: str) -> dict:
    """Return the named options that are not None."""
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _build_model_config(options: Namespace):
    """Build the selected classifier or network config from the provided hyperparameters."""
    config_factory = MODEL_CONFIGS[options.kind]
    settings = _get_provided_options(options, *MODEL_SETTINGS)
    parameters = inspect.signature(config_factory).parameters
    if unsupported_flags := [
        _to_flag(name) for name in settings if name not in parameters
    ]:
        raise SystemExit(f"{options.kind} takes no {', '.join(unsupported_flags)}.")
    return (
        config_factory(**settings, seed=options.seed)
        if "seed" in parameters
        else config_factory(**settings)
    )


def _parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Parse a kafka:// URI into (servers, topic), or return None for any other location."""
    if not location.startswith("kafka://"):
        return None
    servers, _, topic = location.removeprefix("kafka://").partition("/")
    return servers, topic


def _build_routing(spark: SparkSession, options: Namespace) -> Routing:
    def configure_inputs(model: Model) -> Model:
        is_network = isinstance(model, ScaledNetwork)
        return (
            model.with_inputs(options.null_fill, options.epsilon)
            if is_network
            else model
        )

    kind, model_path = options.model
    if options.routing != PER_RUN:
        base_routing = ROUTINGS[options.routing](
            configure_inputs(load_model(spark, model_path, kind))
        )
        return (
            base_routing
            if options.threshold is None
            else routing.with_alarm_threshold(base_routing, options.threshold)
        )
    if options.threshold is not None:
        raise SystemExit(f"With {PER_RUN}, each model keeps its own threshold.")
    if not options.runs_dir or kind not in MODEL_NAMES:
        raise SystemExit(
            f"{PER_RUN} takes --runs-dir and one of {', '.join(MODEL_NAMES)}."
        )
    models = {
        name: configure_inputs(model)
        for name, model in load_models(spark, model_path).items()
    }
    return routing.route_by_run_model(
        RUNS.read(spark, options.runs_dir), models, default=kind
    )


def _build_source(options: Namespace) -> Source:
    settings = _get_provided_options(
        options, "max_messages", "start", "fail_on_data_loss", "min_partitions"
    )
    if kafka_address := _parse_kafka_address(options.source):
        return KafkaSource(*kafka_address, run_id=options.run_id, **settings)
    return FolderSource(
        options.source, skip_missing_files=options.skip_missing_files, **settings
    )


def _build_sink(options: Namespace) -> Sink:
    if kafka_address := _parse_kafka_address(options.sink):
        servers, topics = kafka_address
        return KafkaSink(
            servers, dict(zip((NORMAL, ANOMALY, QUARANTINE), topics.split(",")))
        )
    return FolderSink(options.sink, options.compression)


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM so a job can shut down gracefully."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
