"""Tables maintained incrementally with Structured Streaming.

Late rows must never be dropped, so there is no watermark and a state store would grow without bound. State is kept in
sharded Parquet tables instead, and each micro-batch reads and rewrites only the affected shards.
"""
