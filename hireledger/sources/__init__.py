"""Sources and sinks: landed extracts and logs, published tables, CSV exports, backups and JDBC."""
