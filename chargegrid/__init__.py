"""chargegrid: compare public EV charging capacity with estimated charging demand.

The package cleans raw vehicle-register, charging-station and region-boundary
feeds, assigns stations to regions with a distributed point-in-polygon join,
builds cumulative monthly supply and demand series under adjustable
assumptions, publishes dimension and fact tables and checks them with
declarative data-quality rules.  Everything is expressed with Spark DataFrame
operations so that Catalyst plans the work and it scales out with the data.

Layout:

* ``functions``  column-expression helpers (lenient casts, text cleaning,
  exact decimal rounding, WKT parsing).
* ``sources``    raw feed schemas and readers, versioned table publishing.
* ``operators``  generic relational building blocks (spatial join, month
  calendars and running totals, latest-record merge, quality rules,
  proximity, clustering, classifiers).
* ``plans``      the business models built from those blocks.
* ``streaming``  Structured Streaming versions of the feed jobs.
* ``jobs``       one function per published query: ``(spark, data_dir)``.
"""

__all__ = ["config", "jobs"]
