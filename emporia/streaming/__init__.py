"""Structured Streaming forms of the warehouse jobs.

The streaming jobs read a topic (Kafka, or a folder of topic files) and
hand every micro-batch to ``foreachBatch``, where the batch operators of
``emporia.operators`` run unchanged.  Writes are keyed by the batch id, so a
restart from the checkpoint re-runs an unfinished batch without
duplicating what a finished one wrote.
"""
