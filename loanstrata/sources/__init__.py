"""Readers and writers for landing directories, Parquet tables and shared scratch space."""
