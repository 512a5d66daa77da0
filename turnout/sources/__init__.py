"""Readers and writers for the feed, the log, activity files, reports and stored tables."""
