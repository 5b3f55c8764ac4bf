"""Customer analytics on Spark: loyalty, pizza orders and delivery, subscriptions.

Every analysis is a lazy function from DataFrames to a DataFrame, built only
from Spark built-ins so Catalyst can push filters into the Parquet scans,
prune columns and plan joins and aggregations for the data at hand.

Subpackages:

* ``sources``    -- declared table schemas, checked reads, result sinks.
* ``functions``  -- column expressions: presence tests, dirty-text parsing,
                    wall-clock arithmetic, exact percentages, bands.
* ``operators``  -- reusable DataFrame operators (top row per key, n-th event,
                    as-of snapshots, shares of a population, lag bands).
* ``plans``      -- the analyses of each business area and their end-to-end jobs.
* ``streaming``  -- the same metrics kept current from tables read as streams.
"""

__version__ = "0.3.0"
