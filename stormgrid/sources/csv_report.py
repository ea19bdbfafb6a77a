"""CSV export of summaries for spreadsheets and statistics packages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormgrid.sources.store import TableStore

_CSV_OPTIONS = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(store: TableStore, name: str, rows: DataFrame) -> str:
    """Write rows to CSV in order, with a header and ``NA`` for nulls, and return the directory."""
    version = store.stage(name, rows, "csv", **_CSV_OPTIONS)
    store.commit({name: version})
    return version.paths[0]
