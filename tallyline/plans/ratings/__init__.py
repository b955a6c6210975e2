"""Analyses of the rating log: totals, audiences, similarity and predictions."""
