"""Spark jobs for voting-machine event logs.

Unpack nested log archives, normalise their encoding, validate and
consolidate records, derive state, city, zone and section from file paths,
filter events by message rules and dates, split each machine log into vote
sessions and rank electoral zones by average time per vote.
"""

__version__ = "0.1.0"
