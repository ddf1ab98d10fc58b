"""Typed readers and writers of the raw exports, landed tables and reports."""
