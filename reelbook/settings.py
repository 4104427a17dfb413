"""Configuration parameters for building a viewing history from the input tables."""

from dataclasses import dataclass, field
from datetime import date

# Miniseries whose listed runtime is per episode instead of the usual total across all episodes.
PER_EPISODE_MINISERIES = ("tt0397150",)


@dataclass(frozen=True)
class Settings:
    """Parameters for the episode-level estimates.

    ``as_of`` is the effective end date for unfinished seasons and series that are still running.
    ``exempt_ids`` are the miniseries whose runtime must not be divided among their episodes.
    """

    as_of: date = field(default_factory=date.today)
    exempt_ids: tuple[str, ...] = PER_EPISODE_MINISERIES

    def to_record(self) -> dict:
        """Return a JSON-serializable dict to store as metadata of tables built with these settings."""
        return {"as_of": self.as_of.isoformat(), "exempt_ids": sorted(self.exempt_ids)}

    @classmethod
    def from_record(cls, record: dict) -> "Settings":
        """Deserialize settings from the output of ``to_record``, ignoring unknown keys."""
        return cls(date.fromisoformat(record["as_of"]), tuple(record["exempt_ids"]))


# The built-in queries use fixed as-of dates for reproducible results: the log cutoff date and the
# day after the last log edit. The sample catalog has one additional miniseries with a per-episode
# runtime.
LOG_CUTOFF_SETTINGS = Settings(
    date(2024, 12, 31), (*PER_EPISODE_MINISERIES, "tt300000011")
)
EDIT_CUTOFF_SETTINGS = Settings(date(2025, 3, 1), LOG_CUTOFF_SETTINGS.exempt_ids)
