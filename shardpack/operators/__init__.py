"""DataFrame operators: ordering, skew-safe lookups, sharding, routing and batching."""
