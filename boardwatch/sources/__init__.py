"""Readers of the collector's raw tables and files."""
