"""ledgerlens: order analytics and SQL-metadata search as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers and writers: the shop tables, script corpora, catalog stores.
* ``functions`` - column-level helpers (scalar functions and text patterns).
* ``operators`` - DataFrame-to-DataFrame building blocks (script cleaning and
  statement splitting, catalog extraction, audits, graph closures, search).
* ``plans``     - complete jobs: shop reports, catalog builds, question answering.
* ``streaming`` - incremental versions of jobs over arriving files.
"""

__version__ = "0.1.0"
