"""courierlake: Spark jobs for delivery-logistics data.

Landed order extracts, inventory exports and two message feeds (order status, courier GPS)
become curated tables, streaming aggregates and reports. Every job is a composition of
DataFrame operations planned by Catalyst; see the README for the list of jobs.
"""

__version__ = "0.1.0"
