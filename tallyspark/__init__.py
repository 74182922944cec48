"""tallyspark: a Spark-native personal-finance ledger.

Raw card statement exports and saved cash-record API responses become one
validated, categorized and deduplicated transaction ledger, plus the spending
reports built on it. Every step is a DataFrame transformation, so the same code
runs on a laptop in local mode and on a cluster over very large inputs.

Subpackages:

* ``functions`` - column expressions shared by the jobs (merchant keys, strict
  amount parsing, date checks, label normalization).
* ``sources``   - readers for the input tables, for CSV statement inboxes and for
  folders of saved JSON responses; the partitioned ledger store.
* ``operators`` - the DataFrame -> DataFrame building blocks: validation,
  cleaning, categorization, deduplication, merging, reports, sketches,
  similarity grouping and the category model.
* ``plans``     - whole jobs: one function per named query taking
  ``(spark, tables_dir)``, and the end-to-end ingest pipelines with their sinks.
* ``streaming`` - Structured Streaming ingest of statement files and cash
  responses, with checkpoints, that converges to the batch result.
"""

__version__ = "0.1.0"
