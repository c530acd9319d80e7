"""Multi-step runs: one day end to end, backfills over all days, stream to blacklist."""
