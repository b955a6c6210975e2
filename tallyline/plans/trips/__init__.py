"""Analyses of daily trip metrics for dispatch bases."""
