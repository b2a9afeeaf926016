"""Order-to-invoice analytics for a textile mill, written as Spark DataFrame jobs.

The package rebuilds the business queries of a small textile ERP (contracts,
invoices, sample invoices, exchange rates, production and inspection) as
table-level Spark jobs:

* ``tenun.sources``   - declared schemas, loaders and database reads.
* ``tenun.functions`` - column expressions: text cleaning, exact rounding,
  amounts in words and display formats.
* ``tenun.operators`` - ``DataFrame -> DataFrame`` business operators.
* ``tenun.plans``     - ready jobs of ``(spark, folder)`` that load the tables,
  compose the operators and return or write the result.
* ``tenun.streaming`` - incremental versions of the ingest and running totals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
