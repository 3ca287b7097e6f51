"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

Events can arrive months late and must still be counted, so no watermarks are used. State is keyed
by customer or id instead of by time window.
"""
