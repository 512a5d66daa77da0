"""Analyses of events, groups, members, topics and venues."""
