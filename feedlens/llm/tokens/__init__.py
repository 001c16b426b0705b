"""Encode text to token ids and decode it back, using a given vocabulary."""
