"""feedloom: turn landed REST JSON envelopes into clean relational tables with Spark.

The library reads landing tables that hold one row per HTTP call (with the raw
response body), picks the usable call per request, flattens nested arrays into
typed tables, audits table contracts and loads the results by append, replace or
upsert, in batch or as incremental Structured Streaming jobs. Its first
application is a football warehouse of countries, leagues, teams, venues and
standings (see ``feedloom.plans``).
"""

__version__ = "0.1.0"
