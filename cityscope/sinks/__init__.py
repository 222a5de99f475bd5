"""Writers: Parquet datasets, catalog tables, CSV exports and raw payloads."""
