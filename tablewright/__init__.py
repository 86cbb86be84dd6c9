"""tablewright: Spark jobs for exploring, cleaning and maintaining relational tables.

The library is a set of plain functions from DataFrames to DataFrames, grouped as:

* ``sources``    reading tables, declared schemas, versioned writes, snapshots and views
* ``functions``  column expressions: exact money, number formatting, address splitting, recoding
* ``operators``  table-level building blocks: updates, integrity checks, skew-safe ordered
                 scans, duplicate handling, bundle hierarchies and stock admission
* ``plans``      the jobs of the three workloads (commerce, epidemic, housing), each a function
                 of ``(spark, data_dir)`` that reads the tables it needs and returns a DataFrame
* ``streaming``  the Structured Streaming versions of the jobs that follow arriving rows
"""

__version__ = "0.1.0"
