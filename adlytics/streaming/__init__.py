"""Structured Streaming jobs over the ad-click topic and replayed files.

Running state lives in Spark's checkpointed state store; results leave through
``foreachBatch`` into changelog tables that are idempotent per batch id.
"""
