"""Reminder-campaign targeting, attribution and funnel analytics on Spark.

The package turns the tables of a smart-lock battery-reminder service into
Spark jobs: find locks overdue for a battery check, resolve who to notify,
build and batch push messages, account for deliveries, ingest click and
battery-check captures, attribute each check to the send before it, and
report campaign effectiveness, weekly trends, engagement and response times,
with data-quality and erasure jobs over the stored tables.
"""

__version__ = "0.1.0"
