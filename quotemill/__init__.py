"""quotemill: load daily price bars into a staging table and keep a weekly fact table of mean prices.

The library is a set of DataFrame-to-DataFrame functions built from Spark's own operators:

* ``sources``   - the landing folder (listing and raw lines, or a real CSV folder), Parquet and JDBC tables,
                  and the month-laid-out table format that makes upserts all-or-nothing.
* ``functions`` - column expressions: calendar labels (``year_week``), value cleaning, volume key text.
* ``operators`` - the weekly mean aggregate, the key-matched upsert, and approximate sizing helpers.
* ``plans``     - the jobs a data team runs: load prices, apply delivery batches, refresh the fact table,
                  and the diagnostic reports around them.
* ``streaming`` - Structured Streaming versions of the batch loaders and of the weekly means.
"""

__version__ = "0.1.0"
