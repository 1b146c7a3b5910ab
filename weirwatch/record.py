"""Sensor record schema and the column names and keys shared by all jobs."""

import re
from dataclasses import dataclass
from functools import cached_property

# The plant's sensor names in declared order, as they appear in CSV headers and JSON keys.
DECLARED_FEATURES = (
    "Treat_ScenarioID",
    "Treat_Level2",
    "Treat_Level1",
    "Treat_CurrentVolume",
    "Dam_Level",
    "Dam_CurrentVolume",
    "Treat_PumpFlowLiterMin",
    "Treat_Pump3",
    "Treat_Pump2",
    "Treat_Pump1",
    "Treat_LimitSwitch1",
    "Dam_Pump3",
    "Dam_Pump2",
    "Dam_Pump1",
    "Dam_LimitSwitch",
    "Dam_Chlor_Raw",
)
DECLARED_FIELDS = (*DECLARED_FEATURES, "label")

# The matching column names. All are doubles; label is 0 for normal operation and 1 for an attack.
FEATURES = tuple(name.lower() for name in DECLARED_FEATURES)
FIELDS = (*FEATURES, "label")

MESSAGE_KEY = ("run_id", "partition_no", "msg_offset")
PARTITION_KEY = ("run_id", "partition_no")
LINE_KEY = ("file_id", "line_no")
BATCH_KEY = ("run_id", "batch_id")

# Columns that jobs add alongside the features, plus SQL keywords.
_RESERVED_COLUMNS = {
    *(
        *MESSAGE_KEY,
        *LINE_KEY,
        "sent_at",
        "payload",
        "malformed",
        "digest",
        "payload_sha256",
    ),
    *("line", "width", "places", "cells", "position", "label", "split", "class_rows"),
    *("features", "rawprediction", "probability", "prediction", "reason", "route"),
    *("null", "true", "false", "all", "distinct"),
}


@dataclass(frozen=True)
class Sensors:
    """The ordered feature names of a record, as they appear in CSV headers and JSON keys."""

    declared: tuple[str, ...]

    def __post_init__(self):
        if not self.declared or len(set(self.declared_fields)) <= len(self.declared):
            raise ValueError(
                f"A record needs sensors with names of their own: {self.declared}."
            )

    @property
    def declared_fields(self) -> tuple[str, ...]:
        """The declared feature names and the label."""
        return (*self.declared, "label")

    @cached_property
    def features(self) -> tuple[str, ...]:
        """The feature column names. Names in `DECLARED_FEATURES` are lowercased.

        A name that is not a simple identifier, or is reserved or already used (case-insensitive),
        is replaced with `_sensor_<position>`.
        """
        columns, used_names = [], set(_RESERVED_COLUMNS)
        for position, name in enumerate(self.declared, start=1):
            if (
                not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
                or name.lower() in used_names
            ):
                name = f"_sensor_{position}"
            used_names.add(name.lower())
            columns.append(name.lower() if name in DECLARED_FEATURES else name)
        return tuple(columns)

    @property
    def has_plain_names(self) -> bool:
        """Whether every sensor name is usable as a column name."""
        return not any(name.startswith("_") for name in self.features)

    @property
    def fields(self) -> tuple[str, ...]:
        """The feature columns and the label."""
        return (*self.features, "label")


DEFAULT_SENSORS = Sensors(DECLARED_FEATURES)
