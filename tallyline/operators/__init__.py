"""Skew-resistant DataFrame operators that stay distributed when a few keys hold most rows."""
