"""Structured Streaming jobs built from the batch operators.

Every job takes its source, sink and checkpoint folder explicitly and a
:class:`rillet.streaming.runner.Trigger`: every 10 seconds by default (so
progress is committed at least that often) or ``AVAILABLE_NOW`` to process
what is there and stop. Restarting with the same checkpoint resumes after
the last committed micro-batch.
"""
