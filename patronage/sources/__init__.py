"""Input schemas, checked table reads and result sinks."""

from patronage.sources.keyed import read_keyed, upsert
from patronage.sources.schemas import TABLES
from patronage.sources.sinks import job_dir, shared_dir, write_results, write_table
from patronage.sources.tables import SchemaMismatch, check_schema, file_fingerprint, read_stream, read_table, read_tables, table_path

__all__ = [
    "TABLES",
    "SchemaMismatch",
    "check_schema",
    "file_fingerprint",
    "job_dir",
    "read_keyed",
    "read_stream",
    "read_table",
    "read_tables",
    "shared_dir",
    "table_path",
    "upsert",
    "write_results",
    "write_table",
]
