"""Structured Streaming jobs that write to the same tables as the batch jobs.

None of them uses a watermark, because records can arrive weeks late and must not be dropped.
"""
