"""Near-duplicate detection for embedding vectors using HNSW graphs."""
