"""Queries that stream all available archived messages through a detector or monitor, then stop.

When a workspace is reused, only files added since the previous run are read. A detector's `cap`
is the maximum number of messages per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.defaults import MAX_BATCH_MESSAGES
from weirwatch.functions.values import is_trainable
from weirwatch.models.store import KINDS, load_model, load_models, save_model
from weirwatch.record import FIELDS, MESSAGE_KEY
from weirwatch.session import cached, create_workspace
from weirwatch.sources.small import write_report
from weirwatch.sources.tables import MESSAGES, READINGS, RUNS
from weirwatch.streaming import delivery, monitors, routing, saturation
from weirwatch.streaming.detector import Detector, Routing
from weirwatch.streaming.job import get_checkpoint_path
from weirwatch.streaming.sources import FolderSource, is_first_start
from weirwatch.training.classifiers import fit_classifier, random_forest


def stream_detect_logistic(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    cap: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Run a detector with the saved logistic model and return the records from both sinks."""
    return _get_detector_output(spark, data_dir, workspace, cap, "logistic")


def stream_detect_forest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    cap: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Run a detector with the saved random forest and return the records from both sinks."""
    return _get_detector_output(spark, data_dir, workspace, cap, "forest")


def stream_detect_boosted(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    cap: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Run a detector with the saved boosted trees and return the records from both sinks."""
    return _get_detector_output(spark, data_dir, workspace, cap, "boosted")


def stream_detect_network_graph(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    cap: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Run a detector with the network's exported graph and return the records from both sinks."""
    return _get_detector_output(spark, data_dir, workspace, cap, "network_graph").drop(
        "probability"
    )


def stream_detect_network_weights(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    cap: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Run a detector with the network's layer weights and return the records from both sinks."""
    return _get_detector_output(spark, data_dir, workspace, cap, "network").drop(
        "probability"
    )


def stream_quarantine(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run a detector that quarantines invalid messages in a third sink and return all routes."""
    step = routing.with_quarantine(load_model(spark, data_dir, "forest"))
    records = _run_detector(spark, data_dir, workspace, step).sink.read(spark)
    return records.select(*MESSAGE_KEY, "route", "reason", "prediction")


def stream_model_per_run(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score each message with the model configured for its run, using a single detector."""
    step = routing.route_by_run_model(
        RUNS.read(spark, data_dir), load_models(spark, data_dir)
    )
    records = _run_detector(spark, data_dir, workspace, step).sink.read(spark)
    return records.select(
        *MESSAGE_KEY, "model_name", "defaulted", "prediction", "route"
    )


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score messages deduplicated by run and payload, since all producers send the same records."""
    step = routing.first_copies(load_model(spark, data_dir, "forest"))
    records = _run_detector(spark, data_dir, workspace, step).sink.read(spark)
    return records.select(
        "run_id", "payload_sha256", "prediction", "partition_no", "msg_offset"
    )


def stream_start_at_latest(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Report the backlog skipped per run and partition when starting from the latest offsets."""
    step = routing.by_verdict(load_model(spark, data_dir, "forest"))
    settings = {
        "start": "latest",
        "runs": RUNS.read(spark, data_dir),
        "skip_missing_files": True,
    }
    detector = _run_detector(spark, data_dir, workspace, step, **settings)
    start_offsets = detector.source.start_offsets(spark, detector.checkpoint)
    return delivery.build_backlog_report(start_offsets, detector.sink.read(spark))


def train_then_serve(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train a random forest on the readings, save it for the detector, and score the stream.

    A detector that resumes from its checkpoint reuses the model from its first run.
    """
    workspace = workspace or create_workspace(spark, "serve")
    model_path = f"{workspace}/model"
    if is_first_start(spark, get_checkpoint_path(workspace)):
        with cached(
            READINGS.read_spread(spark, data_dir).filter(is_trainable())
        ) as training_data:
            if not training_data.count():
                raise ValueError(
                    "There are no usable readings, so there is no forest to serve."
                )
            save_model(
                spark, fit_classifier(training_data, random_forest()), model_path
            )
    step = routing.by_verdict(
        load_model(spark, model_path, "forest").as_parameters(spark)
    )
    records = _run_detector(spark, data_dir, workspace, step).sink.read(spark)
    return records.select(*MESSAGE_KEY, "label", "probability", "prediction", "route")


def saturation_throughput(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Find each detector's maximum sustained input rate on this cluster; report each ramp step."""
    workspace = workspace or create_workspace(spark, "saturation")
    models = load_models(spark, data_dir, list(KINDS))
    ramp_steps = saturation.run_ramp_up(
        spark, MESSAGES.path(data_dir), models, workspace
    )
    write_report(spark, f"{workspace}/report", steps=ramp_steps)
    return saturation.get_max_sustained_throughput(ramp_steps)


def stream_rate_series(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Track message rate and the forest's anomaly ratio per run and 5-second send-time window."""
    metric_spec = monitors.rate_series(load_model(spark, data_dir, "forest"))
    return _run_monitor(spark, data_dir, workspace, metric_spec)


def stream_live_confusion(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Track the random forest's cumulative confusion matrix per run, using the message labels."""
    metric_spec = monitors.live_confusion(load_model(spark, data_dir, "forest"))
    return _run_monitor(spark, data_dir, workspace, metric_spec)


def stream_shadow_quality(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare the network in shadow mode with the deployed forest over one-hour sliding windows."""
    models = load_models(spark, data_dir, ["forest", "network"])
    metric_spec = monitors.shadow_quality(*models.values(), names=tuple(models))
    return _run_monitor(spark, data_dir, workspace, metric_spec)


def stream_alert_episodes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Group the random forest's alerts into incidents that an operator can act on."""
    metric_spec = monitors.alert_episodes(load_model(spark, data_dir, "forest"))
    return _run_monitor(spark, data_dir, workspace, metric_spec)


def stream_running_scaler(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Track each sensor's running mean and standard deviation for refreshing the saved scaler."""
    return _run_monitor(spark, data_dir, workspace, monitors.running_scaler())


def stream_scenario_status_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert the forest's latest prediction and alarm count per scenario into the status table."""
    metric_spec = monitors.scenario_status(load_model(spark, data_dir, "forest"))
    return _run_monitor(spark, data_dir, workspace, metric_spec)


def _get_detector_output(
    spark: SparkSession, data_dir: str, workspace: str | None, cap: int, kind: str
) -> DataFrame:
    step = routing.by_verdict(load_model(spark, data_dir, kind))
    records = _run_detector(
        spark, data_dir, workspace, step, max_messages=cap
    ).sink.read(spark)
    return records.select(*MESSAGE_KEY, *FIELDS, "probability", "prediction", "route")


def _run_detector(
    spark: SparkSession, data_dir: str, workspace: str | None, step: Routing, **settings
) -> Detector:
    workspace = workspace or create_workspace(spark, "detector")
    source = FolderSource(MESSAGES.path(data_dir), **settings)
    detector = Detector.in_folder(workspace, source, step)
    detector.run(spark, drain=True)
    return detector


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    figures: monitors.MetricSpec,
) -> DataFrame:
    workspace = workspace or create_workspace(spark, "monitor")
    monitor = monitors.Monitor(
        source=FolderSource(MESSAGES.path(data_dir)),
        figures=figures,
        location=f"{workspace}/table",
        checkpoint=get_checkpoint_path(workspace),
    )
    monitor.run(spark, drain=True)
    return monitor.read(spark)
