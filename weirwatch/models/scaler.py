"""Z-score standardisation of the network's input features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from weirwatch.models.sensor_names import read_sensors, write_sensors
from weirwatch.record import DEFAULT_SENSORS, Sensors
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.small import collect_as_arrow
from weirwatch.sources.tables import NETWORK_FILES

MEAN_FILE = "scaler_mean.txt"
STD_FILE = "scaler_std.txt"
# Added to every standard deviation to avoid division by zero for constant sensors.
EPSILON = 1e-7


def read_exported_files(spark: SparkSession, folder: str, *names: str) -> list[bytes]:
    """Read an exported network's files from its file table if present, else as plain files."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(NETWORK_FILES.path(folder)):
        paths = {name: f"{folder}/{name}" for name in names}
        contents = {
            name: fs.read(path) for name, path in paths.items() if fs.exists(path)
        }
    else:
        files_df = NETWORK_FILES.read(spark, folder)
        rows = collect_as_arrow(
            files_df.filter(files_df.file_name.isin(*names)), len(names)
        ).to_pydict()
        contents = dict(zip(rows["file_name"], rows["content"]))
    if missing := [name for name in names if name not in contents]:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}.")
    return [contents[name] for name in names]


@dataclass(frozen=True)
class Scaler:
    """A standard scaler with one mean and standard deviation per feature, in declared order."""

    means: tuple[float, ...]
    stds: tuple[float, ...]
    sensors: Sensors = DEFAULT_SENSORS
    epsilon: float = EPSILON

    def __post_init__(self):
        num_features = len(self.sensors.declared)
        for name, values in ((MEAN_FILE, self.means), (STD_FILE, self.stds)):
            if len(values) != num_features:
                raise ValueError(
                    f"{name} has {len(values)} numbers, not {num_features}."
                )

    @classmethod
    def parse(
        cls, means: bytes, stds: bytes, sensors: Sensors = DEFAULT_SENSORS
    ) -> "Scaler":
        """Parse the mean and std files, which hold whitespace-separated numbers with no header."""
        return cls(
            tuple(map(float, means.split())), tuple(map(float, stds.split())), sensors
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Scaler":
        """Load the mean and std files, validating that each has one value per feature."""
        sensors = read_sensors(spark, folder) or DEFAULT_SENSORS
        return cls.parse(
            *read_exported_files(spark, folder, MEAN_FILE, STD_FILE), sensors
        )

    @classmethod
    def from_statistics(
        cls, statistics: DataFrame, sensors: Sensors = DEFAULT_SENSORS
    ) -> "Scaler":
        """Build a scaler from (position, mean, scale) rows. A feature with no values gets NaN."""
        rows = collect_as_arrow(statistics, len(sensors.declared)).sort_by("position")
        return cls(
            *(tuple(rows[name].to_numpy().tolist()) for name in ("mean", "scale")),
            sensors,
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the sensor names and the mean and std files.

        Values are written one per line, with enough precision to round-trip exactly.
        """
        for name, values in ((MEAN_FILE, self.means), (STD_FILE, self.stds)):
            text = "".join(f"{value:.18e}\n" for value in values)
            HadoopFileSystem(spark).create(f"{folder}/{name}", text.encode())
        write_sensors(spark, folder, self.sensors)

    def z_scores(self, null_value: float | None = None) -> dict[str, str]:
        """Build SQL for each feature's double-precision z-score, optionally filling nulls first."""
        fill_template = (
            "{}" if null_value is None else f"coalesce({{}}, double('{null_value}'))"
        )
        return {
            name: f"({fill_template.format(name)} - double('{mean}')) / double('{std + self.epsilon}')"
            for name, mean, std in zip(self.sensors.features, self.means, self.stds)
        }

    def standardize(self, records: DataFrame, null_value: float = 0.0) -> DataFrame:
        """Replace each feature with the float32 z-score that the network takes as input.

        Nulls are filled before scaling, so they are not imputed with the mean. NaN and infinite
        values are preserved.
        """
        scaled = {
            name: f"float({z}) AS {name}"
            for name, z in self.z_scores(null_value).items()
        }
        return records.selectExpr(*(scaled.get(name, name) for name in records.columns))

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Apply the same scaling as `standardize` to a matrix whose nulls are already filled."""
        with np.errstate(all="ignore"):
            return ((features - self.means) / np.add(self.stds, self.epsilon)).astype(
                np.float32
            )
