"""Readers: catalog tables, folders of Parquet tables, connectors, JDBC, REST."""
