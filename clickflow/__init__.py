"""clickflow: click-stream analytics as composable Spark DataFrame operators.

Layout:

* ``sources``   - reading the click, action, rule and text tables, as batch
  DataFrames or as file streams, and Kafka/socket reader and writer builders.
* ``functions`` - column expressions (tokenizing, strict parsing, rendering,
  event-time arithmetic) that stay inside whole-stage code generation.
* ``operators`` - DataFrame -> DataFrame building blocks: the skew-safe
  arrival-order scan, running aggregates, lateness, windows, joins, routing.
* ``plans``     - the batch jobs: each takes ``(spark, folder)`` and returns a
  DataFrame over the tables stored in ``folder``.
* ``streaming`` - Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
