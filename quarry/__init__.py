"""quarry: batch and streaming analytics jobs written with the PySpark DataFrame API.

The package is organised by role:

* ``quarry.sources``   readers that turn raw text lines into typed rows, and text sinks
* ``quarry.functions`` column expressions (tokenising, hashing, statistics, text styles)
* ``quarry.operators`` reusable DataFrame operators (modes, top-k, graph statistics,
  weighted PageRank, n-grams, co-occurrence, recommenders and their metrics)
* ``quarry.plans``     end-to-end jobs over a folder of Parquet tables
* ``quarry.streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
