"""Similarity threshold and partitioning settings for the Jaccard join."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their `width`-word shingles have Jaccard similarity >= `percent` / 100.

    The other fields limit the data per task and never affect results. A chunk holds about
    `chunk_documents` documents, or fewer if their total shingle count exceeds `chunk_shingles`.
    One in `probe_every` documents is sampled to detect shingles too frequent for a single task.
    With more than `max_fan_out` shards, postings are shuffled in two stages instead of one.
    """

    width: int = 5
    percent: int = 75
    postings_per_shard: int = 2_000_000
    chunk_documents: int = 512
    chunk_shingles: int = 500_000
    probe_every: int = 256
    max_fan_out: int = 50_000

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("all settings must be positive, and percent at most 100")
