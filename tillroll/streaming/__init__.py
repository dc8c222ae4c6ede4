"""Structured Streaming jobs.

Every job is a function ``start_...(stream, run)`` that returns its running query or queries.
:class:`~tillroll.streaming.run.StreamRun` defines the job's table and checkpoint locations. Restarting
a job with the same folder resumes it from its checkpoint.
"""
