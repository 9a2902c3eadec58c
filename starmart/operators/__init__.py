"""DataFrame operators: keys, dimensions, facts, lookups, checks and merges."""
