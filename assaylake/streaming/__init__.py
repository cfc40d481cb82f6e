"""Structured Streaming flows that incrementally update the batch results as data arrives.

Data can be arbitrarily late, so no flow evicts state with a watermark or depends on arrival order.
"""
