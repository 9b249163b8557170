"""Source readers and result writers for Parquet tables, CSV exports, releases and receipts."""
