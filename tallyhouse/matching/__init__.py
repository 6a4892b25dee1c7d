"""Entity resolution for related customer accounts that key-based deduplication misses."""
