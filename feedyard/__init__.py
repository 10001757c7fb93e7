"""feedyard: Spark jobs for transport feeds that arrive as repeated JSON snapshots.

The library turns raw road-disruption and bus-arrival responses into conformed
records, lands them as JSONL and CSV, keeps keyed tables current under full
refresh, full upsert and partial upsert (in batch or with Structured
Streaming), and derives analysis views, daily summaries, history reports and a
typed fact table.  Everything is expressed with DataFrame operations so that
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
