"""memberpulse: membership and engagement analytics for a venture programme, on Spark.

Cleans booking exports, collapses per-term membership records into a member
dimension, matches bookings and registrations to members by email into one
fact table, keeps the published tables current with re-runnable refreshes,
and computes membership, activity and activation KPIs -- all with the
DataFrame API, so Catalyst and AQE plan the work for any cluster size.
"""

__version__ = "0.1.0"
