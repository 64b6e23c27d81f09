"""Readers and writers for Parquet tables, lakes of daily files and job outputs."""
