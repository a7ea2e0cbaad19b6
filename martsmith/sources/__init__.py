"""Readers and writers: raw tables, CSV files, catalog tables and views, JDBC."""
