"""sluice: event-stream analytics on Spark DataFrames, SQL and Structured Streaming.

The package turns raw event logs (sensor readings, shop clicks, orders and
payment receipts, logins, marketing events, database change records, topic
messages and free text) into keyed running aggregates, event-time and
processing-time windows with late-data rules, timers and alerts, sequence
patterns, two-stream reconciliation, change-data-capture tables and connector
payloads.  Every job is a plain ``DataFrame -> DataFrame`` composition that
Catalyst can optimise; Python runs only where a job needs a per-key state
machine.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's Python functions (pandas steps, UDFs) to executors by
    # value, so executors need no installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
