"""Structured Streaming queries: live counters, landing by arrival day, windowed rates."""
