"""Location and text clustering, and metrics for the resulting regions."""
