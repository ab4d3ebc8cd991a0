"""Structured Streaming versions of the incremental jobs.

Every query reads files as they land (declared schemas, checkpointed offsets),
keeps its running state in Spark's checkpointed state store, and writes through
``foreachBatch`` into keyed logs of attempts named by batch id: a batch replayed after
a restart writes a new attempt, readers use the newest complete attempt of each batch,
so nothing is counted twice and nothing is deleted.
"""
