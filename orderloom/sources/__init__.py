"""Readers and writers for Parquet tables, JSON bodies, versioned stores, snapshots, SQL dumps and JDBC."""
