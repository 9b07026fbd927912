"""mealgrid: Spark DataFrame jobs for food-delivery marketplace analytics.

The package turns the marketplace tables (members, restaurants, menus, products,
orders and their lines, payments and invoices, deliveries, vouchers, monthly plans,
price rules and feedback) into reports, pricing results, bulk-change outputs and
validation findings.  Every job is a plain DataFrame plan so that Catalyst can push
filters into the Parquet scans, prune columns and pick join strategies at any scale.

Sub-packages:

* ``sources``   - table schemas, loading, ingestion and change-set merging
* ``functions`` - reusable column expressions (money, invoices, line values, dates, codes)
* ``operators`` - reusable DataFrame operators (interval lookups, rule matching, top-k)
* ``plans``     - the jobs themselves, one module per business area
* ``streaming`` - Structured Streaming jobs with restart-safe progress
"""

from mealgrid.sources.tables import Tables, table_query

__all__ = ["Tables", "table_query"]
