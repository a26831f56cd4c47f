"""Structured Streaming forms: keyed processors under checkpointed state, the
streaming lookup, run-to-end helpers and state export."""
