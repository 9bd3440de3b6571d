"""Named jobs: each takes a Spark session and a folder of input tables and returns a DataFrame.

These are the library's entry points. They read only the tables they need, wire the
operators together with the settings in ``tablescout.plans.settings``, and stay lazy except
where a job must act (publishing a collection, checking a header, sizing a broadcast).
"""
