"""Incremental updates to the warehouse and its reports with Structured Streaming.

No stream uses a watermark, because hospital records can arrive months late and must still be processed. Each stream
writes its checkpoint and results to a ``Store`` and resumes from that checkpoint when restarted on the same store.
"""
