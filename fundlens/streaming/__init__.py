"""Structured Streaming jobs: loads that run continuously as files land.

Every job reads a landing folder with a declared schema, applies the same
cleaning as the batch load, and writes through ``foreachBatch`` in a way
that is idempotent per micro-batch, so a restart from the checkpoint never
loses or doubles rows. Tests and backfills run them with
``trigger(availableNow=True)``.
"""
