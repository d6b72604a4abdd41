"""Structured Streaming forms of the contract jobs.

Sources are file streams (new files in a folder become micro-batches).
Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off: file sinks commit each batch exactly once, and
``foreachBatch`` sinks write idempotently per batch id.
"""
