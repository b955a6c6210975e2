"""Analyses of the movie catalog: genres, rankings and duplicates."""
