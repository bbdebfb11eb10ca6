"""Generic operators: filters, deduplication, lookups, merges, ids, labels and rules."""
