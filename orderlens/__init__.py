"""orderlens: order-fulfilment analytics on Spark.

Every operator takes DataFrames and returns a lazy DataFrame; nothing is
collected to the driver. Subpackages:

- ``sources``: declared table schemas, readers, writers and catalog publishing.
- ``functions``: column expressions (periods, ratios, labels, code domains,
  risk bands, keyed random draws).
- ``operators``: table-level building blocks (calendars, enrichment, quality
  checks, profiling, sampling, synthesis, anomaly injection and verification).
- ``plans``: the order-intelligence analyses and the jobs that run them over a
  dataset folder.
- ``streaming``: notes on incremental use; all jobs are batch.
"""

__version__ = "0.1.0"
