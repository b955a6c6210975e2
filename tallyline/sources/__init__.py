"""Record layouts and readers for text files, delivery folders and the line archive."""
