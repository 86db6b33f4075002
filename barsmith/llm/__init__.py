"""Training-data preparation: quality rules, deduplication, mixing, tokens, archives and text models."""
