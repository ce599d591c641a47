"""Hotel reservation analytics on Apache Spark.

The package turns the raw extracts of a hotel reservation system (customers,
rooms, services, bookings, payments, service usage and the booking change
feed) into the reports a revenue, fraud and marketing team asks for:
occupancy and seasonality, revenue concentration, price and demand,
cancellations, review flags, key audits and RFM customer segments.

Every report is a function from DataFrames to a DataFrame built only from
Spark's own relational operators, so Catalyst plans it and executors run it.

Layout:

* ``sources``    declared schemas, table loading, landing of raw extracts
* ``functions``  column expressions shared by the reports (status codes,
                 seasons, exact rounding)
* ``operators``  the reports themselves, grouped by business area
* ``plans``      session settings, table sinks and the runnable jobs
* ``streaming``  incremental versions fed by Structured Streaming
"""

__version__ = "0.1.0"
