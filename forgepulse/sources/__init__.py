"""Readers and writers for hourly files, the data lake, stored tables and shared scratch space."""
