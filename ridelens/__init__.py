"""ridelens: trip reporting and zone-graph analytics on Spark DataFrames.

Subpackages:

* `functions` - column expressions: reading number and date text, labels.
* `operators` - reusable DataFrame operators: size-checked lookups, top N,
  exact measures, sketches, sampling, line fits.
* `sources` - table readers, CSV source and sink, validated trip loading.
* `plans` - the analyses: enrichment, reports, zone graph, data quality.
* `streaming` - the trip feed as a Structured Streaming job.
* `jobs` - entry points that take a session and a data folder.
"""

__version__ = "0.1.0"
