"""Exact Jaccard similarity join on document word shingles, using signature trees."""
