"""epiflow: disease-outbreak surveillance data work as Spark DataFrame jobs.

Landed fetches (news feed, report pages, surveillance API) become raw report rows;
raw rows are cleaned (counts from prose, standard countries, ISO dates, surveillance
overrides, fatality rates) and upserted into a master table keyed by report URL;
analytics, audits and feed-health checks read the master, the raw rows and the fetches.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
