"""Readers and writers for the shop's tables, report sinks and message logs."""
