"""The typed training table and the quarantine for records that are invalid for training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weirwatch.operators.datasets import ACCEPTED, read_headers, validate_records
from weirwatch.record import FIELDS, LINE_KEY
from weirwatch.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class TrainingStore:
    """A typed training table and its quarantine, stored as two partitions of each load."""

    spark: SparkSession
    location: str

    def load(self, lines: DataFrame) -> None:
        """Validate CSV records and append new ones to the training table or the quarantine.

        Records are keyed by (file_id, line_no), so a file must have the same ID in every load.
        """
        validated = validate_records(lines, read_headers(lines))
        fs = HadoopFileSystem(self.spark)
        loads = [name for name in fs.names(self.location) if name.startswith("load=")]
        if loads:
            validated = validated.join(self.verdicts(), list(LINE_KEY), "left_anti")
        is_accepted = f"verdict = '{ACCEPTED}'"
        new_records = validated.selectExpr(
            *LINE_KEY,
            *(f"if({is_accepted}, {name}, NULL) AS {name}" for name in FIELDS),
            f"if({is_accepted}, NULL, line) AS line",
            "verdict",
            "bad_field",
            f"if({is_accepted}, 'training', 'quarantine') AS destination",
        )
        load_id = (
            max((int(name.removeprefix("load=")) for name in loads), default=0) + 1
        )
        target = f"{self.location}/load={load_id}"
        if not fs.write_once(
            target, new_records.write.partitionBy("destination").parquet
        ):
            raise FileExistsError(f"Another job has written {target} in the meantime.")

    def training_table(self) -> DataFrame:
        """Return the accepted records."""
        return (
            self._read().filter("destination = 'training'").select(*LINE_KEY, *FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their raw text and rejection reason."""
        rejected = self._read().filter("destination = 'quarantine'")
        return rejected.select(*LINE_KEY, "line", "verdict", "bad_field")

    def verdicts(self) -> DataFrame:
        """Return the validation result for every accepted or quarantined record."""
        return self._read().select(*LINE_KEY, "verdict", "bad_field")

    def _read(self) -> DataFrame:
        fields_ddl = ", ".join(f"{name} double" for name in FIELDS)
        schema = (
            f"file_id bigint, line_no bigint, {fields_ddl}, "
            "line string, verdict string, bad_field string, destination string"
        )
        return self.spark.read.schema(schema).parquet(self.location)
