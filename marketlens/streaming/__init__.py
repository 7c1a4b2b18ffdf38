"""Structured Streaming jobs that keep results current as files arrive.

All jobs read their stream with an explicit schema, keep progress in a
checkpoint folder (so a stop and restart resumes without losing or
re-counting input), and write each micro-batch's output idempotently: a
batch replayed after a failure overwrites its own output instead of adding
to it.
"""
