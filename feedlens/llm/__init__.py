"""Prepare text corpora for language model training: filter, deduplicate, mask and pack."""
