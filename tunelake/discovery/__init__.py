"""Listening pattern analysis: sketches, song and listener similarity, and session graphs."""
