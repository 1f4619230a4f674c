"""Readers of the archive, the event topic, the refined table and the store log."""
