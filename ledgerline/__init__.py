"""ledgerline: regional price and demography reports and car-rental warehouse loads on Spark.

The package is a set of plain DataFrame functions:

* ``sources``   typed reads of Parquet tables and delimited text, report export, versioned table states
* ``functions`` column expressions (price parsing, epoch days, exact half-up rounding, hash keys)
* ``operators`` reusable relational building blocks (latest-per-key, histories, as-of lookup,
  interval counting, connected components, sketches)
* ``plans``     the reports and warehouse loaders built from those blocks
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
