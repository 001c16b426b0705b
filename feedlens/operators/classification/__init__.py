"""Linear text classifiers: feature extraction, training, word lists and evaluation."""
