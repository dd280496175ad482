"""Structured Streaming jobs over topic captures and export folders.

Each job reads with a declared schema, keeps its progress in a checkpoint,
and writes through a sink that a restart cannot duplicate: a file sink, or
``foreachBatch`` writing each micro-batch to a folder named by its batch id
exactly once (a replayed batch that already committed is skipped).
"""
