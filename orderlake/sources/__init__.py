"""Where data enters and leaves: landing files, landing line tables and path-based tables."""

from .landing import (
    batch_range,
    compact_landing,
    empty_records,
    parse_lines,
    read_landing,
    read_landing_lines,
    read_landing_or_empty,
    write_landing,
    write_landing_batch,
    write_lines,
)
from .tables import TableStore, configure, read_or_none, run_dir, shared_dir

__all__ = [
    "TableStore",
    "batch_range",
    "compact_landing",
    "configure",
    "empty_records",
    "parse_lines",
    "read_landing",
    "read_landing_lines",
    "read_landing_or_empty",
    "read_or_none",
    "run_dir",
    "shared_dir",
    "write_landing",
    "write_landing_batch",
    "write_lines",
]
