"""Streaming queries that update the store's live tables as files arrive.

Sessions can arrive days late and must never be dropped. For results that become final, such as a
closed hourly window, Spark's state store holds the running state until the watermark passes; late
rows are handled separately through tables. For results that any session may still change, all
state is kept in tables, and each micro-batch appends its changes. Batches are idempotent, which
gives exactly-once results across restarts.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
