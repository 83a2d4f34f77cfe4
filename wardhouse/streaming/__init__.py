"""Structured Streaming pipeline for the message feed.

Messages can arrive weeks out of order and must not be dropped, so no watermarks are used. Every stream checkpoints
to the warehouse, and every sink is idempotent when a micro-batch is replayed after a restart.
"""
