"""The range of daily files in a study and its sliding training windows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit


@dataclass(frozen=True)
class Schedule:
    """Daily files ``first_day`` to ``last_day``. The blacklist for day T is trained on the ``window`` files before T.

    There are two notions of day. The file index (``day_idx``) determines which windows a record belongs to, while
    the event date (``log_date``) determines its age. File N is expected to contain records dated ``day_zero`` + N.
    """

    first_day: int = 1
    last_day: int = 17
    window: int = 5
    day_zero: date = date(2024, 2, 24)

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"window must be at least one day, got {self.window}")
        if self.last_day < self.first_day:
            raise ValueError(
                f"last_day {self.last_day} is before first_day {self.first_day}"
            )

    @classmethod
    def for_target(cls, target_day: int, window: int = 5) -> "Schedule":
        """Create a schedule whose only target day is ``target_day``."""
        return cls(first_day=target_day - window, last_day=target_day, window=window)

    @property
    def days(self) -> range:
        return range(self.first_day, self.last_day + 1)

    @property
    def training_days(self) -> range:
        """Days in at least one training window: all except the last."""
        return range(self.first_day, self.last_day)

    @property
    def first_target(self) -> int:
        return self.first_day + self.window

    @property
    def target_days(self) -> range:
        """Days preceded by a full training window."""
        return range(self.first_target, self.last_day + 1)

    def file_date(self, day_idx: Column) -> Column:
        """Return the expected event date for records in file ``day_idx``."""
        return date_add(lit(self.day_zero), day_idx)

    def is_late(self) -> Column:
        """Return a predicate for late-arriving records, which are dated before their source file."""
        return col("log_date") < self.file_date(col("day_idx"))

    def is_early(self) -> Column:
        """Return a predicate for records dated after their source file, for example due to clock skew."""
        return col("log_date") > self.file_date(col("day_idx"))


DEFAULT_SCHEDULE = Schedule()
