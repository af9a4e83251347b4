"""Structured Streaming forms of the jobs: keyed state, watermarks, checkpointed sinks."""
