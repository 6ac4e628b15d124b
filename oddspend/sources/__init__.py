"""Readers and writers for log files, CSV exports, keyed tables and saved models."""
