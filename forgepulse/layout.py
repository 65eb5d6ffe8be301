"""Storage paths and table names for a deployment."""

from __future__ import annotations

from dataclasses import MISSING, dataclass, fields


@dataclass(frozen=True)
class Layout:
    """Directories (any Hadoop file system URI) and table names used by the jobs.

    Attributes:
        archive: hourly gzipped JSON Lines files awaiting ingestion.
        lake: typed, nested Parquet, one directory per delivered hour.
        clean: flattened events, one directory per landed file.
        counts: published watch counts, one directory per hour.
        quarantine: rejected lines and rows.
        warehouse: persisted tables, one directory per table.
        checkpoints: streaming job checkpoints.
        events_table: name of the flattened events table.
        watch_table: name of the main watch counts table.
    """

    archive: str
    lake: str
    clean: str
    counts: str
    quarantine: str
    warehouse: str
    checkpoints: str
    events_table: str = "activity_events"
    watch_table: str = "watch_counts"

    @classmethod
    def under(cls, root: str, **overrides: str) -> Layout:
        """Create a layout with every directory under ``root``, except those set in ``overrides``."""
        default_paths = {
            f.name: f"{root.rstrip('/')}/{f.name}"
            for f in fields(cls)
            if f.default is MISSING
        }
        return cls(**{**default_paths, **overrides})

    def table_path(self, name: str) -> str:
        return f"{self.warehouse}/{name}"
