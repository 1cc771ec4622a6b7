"""Spark jobs for a pizza delivery service.

The package turns the service's raw feeds (order lines, courier trips, couriers, the menu and
customer ratings) into typed tables and answers business questions about them: order volume,
courier performance, ingredient use, pricing, ratings and profit.

Layout:

- ``sources``: declared schemas of the raw feeds, readers, and a versioned table store.
- ``functions``: column expressions shared by the jobs (list parsing, minute gaps, week numbers,
  exact rounding, prices).
- ``operators``: DataFrame-to-DataFrame jobs, grouped by subject.
- ``plans``: entry points that read a folder of raw feeds and run one job end to end.
- ``streaming``: Structured Streaming versions of the cleaning, counting and rating jobs.
"""

__all__ = ["__version__", "functions", "operators", "plans", "sources", "streaming"]

# Release of the jobs. Stored tables and stream checkpoints live under a folder named after it,
# so a release that changes what a job writes never resumes another release's state.
__version__ = "0.1.0"
