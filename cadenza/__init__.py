"""cadenza: a Spark warehouse for subscription and playback data.

Raw plays land in a text-typed bronze layer with their provenance, are cleaned,
deduplicated and late-flagged into silver, and are modelled into a star schema
whose fact table is partitioned by event-time month. Every play is attributed
to the plan tier the listener held at the moment of the play.

Sub-packages:

* ``functions``  column expressions shared by all jobs (time keys, gates, rounding, skew handling)
* ``sources``    declared schemas, source readers and the committed table store
* ``operators``  DataFrame -> DataFrame building blocks of every layer and report
* ``plans``      multi-step jobs (loads, rebuilds, refreshes) and named query runners
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
