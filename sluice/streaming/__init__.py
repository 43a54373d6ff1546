"""Structured Streaming jobs: running word counts that resume from a
checkpoint, event-time window counts with allowed lateness, and a change-fed
table kept current by key.  Sinks are written per micro-batch into folders
named by batch id, so a replayed batch overwrites its own output and the
results are exactly-once even though the batch may run twice."""
