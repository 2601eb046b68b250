"""Sources and sinks: typed table scans, raw delimited files and JSON exchange."""

from cinerank.sources.json_exchange import export_json, read_json
from cinerank.sources.tables import Store, read_table, write_table

__all__ = ["Store", "export_json",
           "read_json", "read_table", "write_table"]
