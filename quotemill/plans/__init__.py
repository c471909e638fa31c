"""The jobs a data team runs over the price tables, and the reports that check them.

* ``staging``         - file loads and delivery-batch upserts into the staging table.
* ``fact``            - fact refresh: full, touched months, month by month, after a load.
* ``reports``         - checks of staging, deliveries and the fact table.
* ``moving_together`` - tickers whose weekly returns correlate.
* ``repair``          - removal of incomplete, repeated and orphaned rows.
* ``landing_reports`` - checks of the landing folder, run before a load.
* ``table_jobs``      - every job and report over a folder of price tables, ``(spark, tables_dir)``.

The ``.sql`` files beside these modules state queries in SQL for DuckDB; tests compare them.
"""
