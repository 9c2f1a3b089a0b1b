"""Readers for upstream tables and writers for summary tables, reports and scripts."""
