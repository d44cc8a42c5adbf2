"""Structured Streaming jobs that incrementally update tables as responses, actions and shots arrive.

No job sets a watermark, because the feed delivers responses many days late and none may be dropped. The final table
is independent of arrival order, micro-batch boundaries and restarts.
"""
