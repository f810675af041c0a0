"""feedlake: a Spark-native lake for popular-post listings.

Raw listing responses are landed as JSON lines, unpacked into bronze post
snapshots, cleaned into three silver histories (popular posts, gild tiers and
award kinds), rolled up into monthly gold tables and summarised by reports.
Every step is a DataFrame -> DataFrame function, so Catalyst plans each job
as a whole; reads and writes sit at the edges in ``feedlake.sources``.
"""

__version__ = "0.1.0"
