"""Read and write the sidecar file that lists an exported model's feature names in order."""

import json

from pyspark.sql import SparkSession

from weirwatch.record import Sensors
from weirwatch.sources.files import HadoopFileSystem

SENSORS_FILE = "sensors.json"


def write_sensors(spark: SparkSession, folder: str, sensors: Sensors) -> None:
    """Write the sensor names as they appear in CSV headers and JSON keys."""
    HadoopFileSystem(spark).create(
        f"{folder}/{SENSORS_FILE}", json.dumps(sensors.declared).encode()
    )


def read_sensors(spark: SparkSession, folder: str) -> Sensors | None:
    """Return the sensor names exported with a model, or None if the file doesn't exist."""
    fs = HadoopFileSystem(spark)
    path = f"{folder}/{SENSORS_FILE}"
    return Sensors(tuple(json.loads(fs.read(path)))) if fs.exists(path) else None
