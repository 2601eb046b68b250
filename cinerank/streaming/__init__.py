"""Structured Streaming jobs over the application log: the rating-payload filter, the
typed event stream with its quarantine, the recent-history state, keyed upserts of the
rating table and the real-time recommendation lists."""
