"""Readers and writers: landed lines, the stored readings table, the cell
store and the tab-separated hourly and report text outputs."""

from airtrail.sources.lines import (
    line_fields,
    non_header_readings,
    quarantined_lines,
    read_lines_table,
    read_readings,
    read_text_lines,
    split_readings,
    usable_readings,
)
from airtrail.sources.store import (
    read_cells,
    read_table,
    replace_batch,
    scratch_path,
    write_sorted,
)
from airtrail.sources.text_io import read_hourly, write_hourly, write_report

__all__ = [
    "line_fields", "non_header_readings", "quarantined_lines", "read_lines_table", "read_readings", "read_text_lines",
    "split_readings", "usable_readings", "replace_batch", "read_cells", "read_table",
    "scratch_path", "write_sorted", "read_hourly", "write_hourly", "write_report",
]
