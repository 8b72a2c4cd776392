"""zoneflow: zone-to-zone trip analytics on Spark.

The library turns raw monthly trip deliveries of several city trip services
(street-hail taxis, outer-area taxis and for-hire vehicles) into one conformed
trip store and answers questions about it with lazy DataFrame operators:
pickups and drop-offs per zone, service comparisons, airport and commute
flows, yearly trends, links between zones and district statistics, and zone
geometry.

Layout:

* ``zoneflow.sources``   - reading raw tables, the trip store and CSV files; sinks.
* ``zoneflow.functions`` - column expressions (delivery names, time of day,
  name similarity, map projection, number parsing).
* ``zoneflow.operators`` - reusable DataFrame -> DataFrame building blocks.
* ``zoneflow.plans``     - end-to-end jobs, one function per question, each
  taking ``(spark, root)`` where ``root`` is the folder of input tables.
* ``zoneflow.streaming`` - Structured Streaming versions of ingest and counts.
"""

__version__ = "0.1.0"
