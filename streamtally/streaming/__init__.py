"""Stream runners, checkpointed sinks and per-record writers."""
