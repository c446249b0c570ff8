"""Training-data operators: cleaning, deduplicating, tokenizing, packing and searching text at scale."""
