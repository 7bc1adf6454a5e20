"""Sources and sinks: typed table scans, JDBC extracts and literal catalogs."""

from encore.sources.tables import SCHEMAS, Dataset, conform, load_table

__all__ = ["SCHEMAS", "Dataset", "conform", "load_table"]
