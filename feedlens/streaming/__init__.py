"""Structured Streaming jobs for the live feed, with utilities to run and replay them."""
