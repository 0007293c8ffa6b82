"""Domain-agnostic table operations: merges, dimension history, lookups and statistics."""
