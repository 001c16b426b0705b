"""Trend, regional and sentiment analysis of short social posts on Apache Spark."""
