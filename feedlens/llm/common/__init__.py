"""What the corpus operators share: array layouts, task plumbing, samples and graph components."""
