"""firmlake: company-registry preparation jobs on Spark.

The package turns raw company-registry extracts (legal units, establishments,
yearly registrations, trade certifications, activity and postal lookups) into
analysis-ready tables: a lead list, one golden record per establishment,
data-quality profiles, enrichment key batches and the bookkeeping of a
rate-limited enrichment run.  Everything is expressed with the DataFrame API so
that Catalyst plans it and the work spreads over a cluster.

Layout:

* ``functions``  column expressions (normalizers, labels, validators)
* ``sources``    readers and writers (Parquet, lenient CSV, key batch files)
* ``operators``  generic table operators (first non-null per key, batching,
                 profiling, lookups, connected components, enrichment calls)
* ``plans``      the registry jobs composed from the operators
* ``streaming``  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
