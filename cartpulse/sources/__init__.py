"""Readers: the event topic, landed CSV export files and the raw layer."""
