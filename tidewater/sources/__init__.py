"""Readers: stored tables with fixed schemas, text files, message topics and table replays."""
