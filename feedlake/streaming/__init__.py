"""Structured Streaming jobs over arriving landing pages and bronze rows.

Every job writes through ``foreachBatch`` into tables partitioned by
``batch_id``, overwriting that batch's partitions dynamically: a micro-batch
replayed after a failure rewrites exactly what its first attempt wrote, and
the streaming checkpoint records which batches are done.  So a stop and a
restart at any point give the same final tables, with no rows lost or
doubled.
"""
