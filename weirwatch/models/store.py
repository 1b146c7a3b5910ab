"""Model persistence, shared by training and serving."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from weirwatch.models.base import Model
from weirwatch.models.fitted import FittedClassifier
from weirwatch.models.logistic import LogisticModel
from weirwatch.models.network import Network, NetworkGraph
from weirwatch.models.scaler import Scaler
from weirwatch.models.trees import BoostedTrees, Forest
from weirwatch.session import run_concurrently
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.versions import get_current_path, publish

MODEL_NAMES = ("logistic", "forest", "boosted", "network")
KINDS = {
    "logistic": LogisticModel,
    "forest": Forest,
    "boosted": BoostedTrees,
    "network": Network,
    "network_graph": NetworkGraph,
}


def save_model(spark: SparkSession, model: Model, location: str) -> str:
    """Publish a new model version. A detector starting mid-write loads the old version intact."""
    return publish(spark, location, lambda folder: model.write(spark, folder))


def save_and_reload(spark: SparkSession, model: Model, location: str) -> Model:
    """Save a model and return it as a detector would load it."""
    return type(model).read(spark, save_model(spark, model, location))


def load_model(spark: SparkSession, location: str, kind: str) -> Model:
    """Load the current model, either a saved Spark ML model or exported parameters of `kind`.

    A subfolder named after the kind, such as `forest`, takes precedence over `location` itself.
    """
    folder = _resolve_model_folder(spark, location, kind)
    is_spark_ml = HadoopFileSystem(spark).exists(f"{folder}/stages")
    return (FittedClassifier if is_spark_ml else KINDS[kind]).read(spark, folder)


def load_models(
    spark: SparkSession, location: str, kinds: Sequence[str] = MODEL_NAMES
) -> dict[str, Model]:
    """Load several models concurrently from one location and return them keyed by kind."""
    models = run_concurrently(
        spark, lambda kind: load_model(spark, location, kind), kinds
    )
    return dict(zip(kinds, models))


def load_scaler(spark: SparkSession, location: str) -> Scaler:
    """Load the current network's scaler without loading the network itself."""
    return Scaler.read(spark, _resolve_model_folder(spark, location, "network"))


def _resolve_model_folder(spark: SparkSession, location: str, kind: str) -> str:
    if kind not in KINDS:
        raise ValueError(
            f"The kind of model is one of {', '.join(KINDS)}, not {kind!r}."
        )
    subfolder = f"{location}/{kind.removesuffix('_graph')}"
    return get_current_path(
        spark, subfolder if HadoopFileSystem(spark).exists(subfolder) else location
    )
