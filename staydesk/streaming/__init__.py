"""Structured Streaming jobs over the message topics: exact deduplication with
bounded state, keyed presence state, and checkpointed sinks for the outbox,
dead letters and the security log."""
