"""Readers for trip tables, raw CSV lines and the gazetteer, and report sinks."""
