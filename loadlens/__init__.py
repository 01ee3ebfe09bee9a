"""loadlens: Spark analytics for load tests of model-inference fleets.

The package turns load-generator logs, scraped counter and gauge series and
cluster status snapshots into per-client results, sliding-window latency,
proxy-overhead and GPU-utilization signals, and comparisons of fixed and
autoscaled server fleets across repeated runs.

Layout:

* ``sources``   - table readers, archived-CSV import, response decoding, sinks
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - complete jobs taking ``(spark, root)``
* ``streaming`` - Structured Streaming versions of the live jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
