"""nilometer: Spark-native analytics for measurements keyed by place and time.

The library covers two flows over weather, air-quality and solar data:

* a batch warehouse (CSV exports -> bronze -> silver -> gold star schema,
  loaded incrementally and checked by data tests), and
* a live flow (API observations -> broker envelopes -> a readings table with
  hourly and daily rollups, monitoring views and health checks).

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function so the same transform serves batch tables and streams. Jobs that
read a folder of tables live in :mod:`nilometer.plans`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
