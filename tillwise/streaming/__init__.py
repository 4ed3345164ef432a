"""Tables updated incrementally by Structured Streaming as source files arrive.

Rows can arrive months late and must not be dropped, so no job sets a watermark. Results are independent of
arrival order, batch size and restarts.
"""
