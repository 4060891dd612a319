"""Data I/O: declared schemas, CSV and Parquet tables, uploads, snapshots and the run log."""
