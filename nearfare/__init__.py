"""Exact nearest-neighbour fare prediction as composable Spark DataFrame operators.

The package turns a ride feed and a weather feed into a labelled table, draws
reproducible exact-size splits by seeded hash, scores test rows against training
rows with a mixed numeric/categorical distance, keeps the k nearest (ties at the
radius included) and reports prediction error.

Layout:

* ``sources``    -- reading the typed tables and the raw CSV feed lines.
* ``functions``  -- Column expressions: time slots, distances, rounding, bands.
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, joins, sampling,
  scaling, neighbours, evaluation, profiling).
* ``plans``      -- whole jobs over a folder of tables, one function per job.
* ``streaming``  -- Structured Streaming versions of the ingest and enrich jobs.
"""

__version__ = "0.1.0"
