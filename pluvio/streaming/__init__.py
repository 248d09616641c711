"""Structured Streaming forms of the jobs: restartable, checkpointed, exactly-once publishing."""
