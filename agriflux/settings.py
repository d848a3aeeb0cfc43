"""Settings of the sensor job, with the defaults the job has always used."""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns every landing file must carry; a file lacking one is set aside.
REQUIRED_COLUMNS = ("sensor_id", "timestamp", "reading_type", "value", "battery_level")

# Physical type each required column is expected to have in a file footer.
EXPECTED_FOOTER_TYPES = {
    "sensor_id": "string",
    "timestamp": "string",
    "reading_type": "string",
    "value": "double",
    "battery_level": "double",
}

# Footer types that count as numeric for the value and battery checks.
NUMERIC_FOOTER_TYPES = ("double", "float", "halffloat", "int64", "int32", "int16", "int8",
                         "uint64", "uint32", "uint16", "uint8")

# Optional columns some gateways add; they take part in deduplication and reach the output.
EXTRA_COLUMNS = ("firmware", "rssi_dbm")

# The seven data columns of a reading, in output order.
DATA_COLUMNS = REQUIRED_COLUMNS + EXTRA_COLUMNS

# A reading belongs to one series: one device measuring one quantity.
SERIES_KEYS = ("sensor_id", "reading_type")

# Default linear calibration per reading type (multiplier, offset): the identity.
DEFAULT_CALIBRATION = {
    "temperature": (1.0, 0.0),
    "humidity": (1.0, 0.0),
    "soil_moisture": (1.0, 0.0),
    "light_intensity": (1.0, 0.0),
}

# Default normal range per reading type (min, max), bounds included.
DEFAULT_RANGES = {
    "temperature": (-20.0, 60.0),
    "humidity": (0.0, 100.0),
    "soil_moisture": (0.0, 100.0),
    "light_intensity": (0.0, 100000.0),
}


@dataclass(frozen=True)
class Settings:
    """Tunable behaviour of the job.

    ``local_timezone``   zone of the farm; local dates, hours and text use it.
    ``z_threshold``      a reading more than this many sample standard deviations from its
                         type's mean is an outlier (strict comparison).
    ``low_outliers``     ``"symmetric"`` caps low outliers at ``mean - z*std``; ``"upper"`` sets
                         every outlier, low or high, to ``mean + z*std``.
    ``rolling_days``     number of observed days in the rolling mean, the current one included.
    ``median``           ``"exact"`` or ``"approx"`` battery median.
    ``median_accuracy``  accuracy of the approximate median (rank error about 1/accuracy).
    ``on_bad_timestamp`` ``"drop"`` sets unparsable rows aside; ``"raise"`` fails the run.
    ``broadcast_rows``   largest lookup table (rows) that is shipped to every task.
    ``partition_columns`` directory layout of the published readings.
    ``extra_columns``    further columns of the readings, as (name, type) pairs: they take part in
                         deduplication and reach every output, after the standard columns.
    """

    local_timezone: str = "Asia/Kolkata"
    z_threshold: float = 3.0
    low_outliers: str = "symmetric"
    rolling_days: int = 7
    median: str = "exact"
    median_accuracy: int = 10000
    on_bad_timestamp: str = "drop"
    broadcast_rows: int = 1_000_000
    partition_columns: tuple = ("date", "sensor_id")
    extra_columns: tuple = ()
    calibration: dict = field(default_factory=lambda: dict(DEFAULT_CALIBRATION))
    ranges: dict = field(default_factory=lambda: dict(DEFAULT_RANGES))

    @property
    def extra_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.extra_columns)

    def __post_init__(self):
        if self.low_outliers not in ("symmetric", "upper"):
            raise ValueError("low_outliers must be 'symmetric' or 'upper'")
        if self.median not in ("exact", "approx"):
            raise ValueError("median must be 'exact' or 'approx'")
        if self.on_bad_timestamp not in ("drop", "raise"):
            raise ValueError("on_bad_timestamp must be 'drop' or 'raise'")
        if self.rolling_days < 1:
            raise ValueError("rolling_days must be at least 1")
