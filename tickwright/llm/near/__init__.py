"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification."""
