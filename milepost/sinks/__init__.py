"""Output sinks. Every write is safe to retry after an interruption. Each output assumes a single writer at a time."""
