"""Sources and sinks: stored Parquet tables, raw CSV exports, incremental loads."""

from orderlens.sources.csv_files import ingest_tables, read_csv
from orderlens.sources.tables import (
    read_table,
    read_tables,
    shared_dir,
    table_path,
    write_dataset,
    write_table,
    write_tables_concurrently,
)

__all__ = [
    "ingest_tables",
    "read_csv",
    "read_table",
    "read_tables",
    "shared_dir",
    "table_path",
    "write_dataset",
    "write_table",
    "write_tables_concurrently",
]
