"""Batch jobs that validate their input, run operators and write to an output directory."""
