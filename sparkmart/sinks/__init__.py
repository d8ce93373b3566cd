"""Writers for CSV exports, date-partitioned and full-refresh Parquet tables, incremental tables and JDBC tables."""
