"""Streaming jobs that incrementally update a persisted table from incoming files.

Each job takes ``(spark, data_dir, out_dir)``, processes the files that arrived since its last run with that
``out_dir``, and returns the table. If ``poll_seconds`` is set, it polls continuously instead of returning.

No watermarks are used, because late rows must never be dropped. Merges are resolved by event time and produce
the same table regardless of batching, ordering or duplicate delivery, which also makes restarts safe.
"""
