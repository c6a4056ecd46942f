"""gridflow: American-football feed pipelines on Spark.

Raw league feeds (plays, participation, schedules, box scores, rosters,
tracking, advanced stats and player ids) become validated player-game,
player-week and team-game tables. The package is organised by role:

* ``gridflow.functions`` - column expressions (NaN handling, id cleaning, flags).
* ``gridflow.operators`` - reusable DataFrame operators (dedupe, wide merges,
  role rollups, the quality gate, profiling, exact medians, id clustering).
* ``gridflow.sources`` - raw scans, the typed stored tables and their keyed
  upsert, CSV and JSON sinks, batched delivery.
* ``gridflow.plans`` - the eleven feeds, marts, quality and profile reports,
  and the backfill / weekly-refresh / profiling jobs.
* ``gridflow.streaming`` - continuously maintained tables.
"""

__version__ = "0.1.0"
