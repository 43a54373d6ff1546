"""Writers: file tables, relational tables (append and upsert), key-value
stores, search indexes and message topics.

Each writer takes the payload as a DataFrame (shaped by
:mod:`sluice.plans.publish`) and sends it from the executors, one batched
connection per task.  Clients are passed in as factories, so no host or
credential is fixed in a job.
"""
