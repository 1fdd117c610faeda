"""cabstar: load raw taxi-trip files into an analytics-ready star schema with PySpark.

The package is organised by role:

* ``cabstar.schemas`` declares every staged and warehouse table once (types, keys,
  NOT NULL columns, text limits, foreign keys); conformance, checks and DDL read it.
* ``cabstar.functions`` holds Column expressions (key defaults, rounding, calendar parts).
* ``cabstar.sources`` reads files, routes them by name and conforms them to staging.
* ``cabstar.operators`` holds the DataFrame operators: validity rules, fact mapping,
  dense keys, dimensions, constraint checks and layout-aware access.
* ``cabstar.plans`` composes operators into jobs: staging loads, the full refresh,
  incremental loads and reports over the fact.
* ``cabstar.streaming`` runs the same staging and fact logic as Structured Streaming jobs.
"""

__version__ = "0.1.0"
