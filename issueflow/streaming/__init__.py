"""Structured Streaming jobs that keep bronze, facts and counters current as landed files arrive.

Every job reads new files with a checkpointed file source, processes what is
available and stops (``availableNow``), and can be killed and restarted: a
micro-batch writes only to folders named after its batch id, with overwrite, so
a batch replayed after a failure replaces its own output instead of adding to it.
"""
