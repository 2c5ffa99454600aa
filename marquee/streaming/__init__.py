"""Structured Streaming jobs over the ratings log and catalogue deliveries."""
