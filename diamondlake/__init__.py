"""diamondlake: a Spark-native baseball statistics warehouse.

The package turns landed JSON feeds (schedules, box scores, play-by-play,
people, teams) and landed text files into warehouse tables, keeps those tables
current with repeatable merges and repairs, and answers analysis questions
about them: batting rates by lineup slot, how the ninth hitter relates to run
scoring, rankings, batted-ball locations and data coverage.

Layout:
    functions/  column expressions (measures, lenient parsing, field geometry)
    sources/    readers for stored tables, JSON landings and landed files
    operators/  DataFrame-to-DataFrame jobs
    plans/      runnable jobs that load tables from a warehouse folder
    streaming/  Structured Streaming versions of the merge jobs
"""

__version__ = "0.1.0"
