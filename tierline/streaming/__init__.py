"""Streaming jobs that keep tables up to date from the change streams.

They are called like the batch jobs. Each processes the available files in micro-batches and then
returns its table; with ``every_seconds`` it keeps polling instead. A job restarted on the same
warehouse resumes from its checkpoint.

No job uses a watermark, so late-arriving changes are never dropped. State with one row per key is
kept in Spark's state store. Larger state is kept in warehouse tables, where a key with a huge
history is not limited to a single task.
"""
