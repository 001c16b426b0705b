"""Operators for analyzing post lengths, words, hashtags, authors and deliveries."""
