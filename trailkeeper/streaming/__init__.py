"""Structured Streaming jobs.

Audit rows can arrive days late and must never be dropped, so no watermark could safely evict state. These
jobs therefore keep their state in their target tables instead of in the executors' state stores.
"""
