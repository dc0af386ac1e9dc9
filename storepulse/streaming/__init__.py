"""Structured Streaming jobs: the webhook flows over a stream of captured
requests, live health counters and failure alerts over the audit log."""
