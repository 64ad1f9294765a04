"""DataFrame-to-DataFrame building blocks: relational patterns, merges, marks and load state."""
