"""Structured Streaming jobs that update the lake incrementally as data arrives.

Each ``start_*`` function takes a streaming DataFrame and a lake, and stores its checkpoint in that
lake. No job uses a watermark, because corrections must be applied however late they arrive. The
stored results are independent of arrival order, micro-batch boundaries and restarts.
"""
