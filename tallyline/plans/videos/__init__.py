"""Analyses of video snapshots and the links between videos."""
