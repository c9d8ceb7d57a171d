"""Readers and writers for landing zone files, stored tables and data exchange formats."""
