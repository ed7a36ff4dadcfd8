"""Structured Streaming versions of the feed jobs.

The merges read each feed in the order of its load times, a few loads in every
micro-batch, into bucketed tables of current records with a ledger of the loads
applied (see ``chargegrid.plans.refresh``).  The stream's checkpoint and the
ledger together make sure that a restart neither skips a load nor counts it twice.
The windowed counts read landed files as they come.
"""
