"""fleetlake: Spark-native conformance and metrics for monthly vehicle-fleet releases.

The package turns raw, dirty registry extracts into a clean Silver snapshot and a set of
Gold fleet metrics, and keeps the load history in an append-only ledger.  Every step is a
plain function over Spark ``DataFrame`` and ``Column`` objects, so the work is planned by
Catalyst and runs distributed; nothing is collected to the driver except tiny control
tables (rule sets, check results, run records).

Sub-packages
------------
``functions``   column expressions: text normalisation, accent folding, number parsing
``operators``   generic DataFrame operators: cleaning, contracts, dimensions, metrics,
                catalog handling and the load ledger
``sources``     readers of landed tables and payloads, and the sinks
``plans``       the fleet jobs composed from the operators (Silver, Gold, refresh, reports)
``streaming``   Structured Streaming versions of the ingest and running totals
"""

__version__ = "0.1.0"
