"""Structured Streaming: running metrics and tables that are updated incrementally as files arrive."""
