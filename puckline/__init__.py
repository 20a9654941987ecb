"""puckline: expected-goals analytics for ice-hockey event data on Spark.

The package turns landed statistics pages, schedules, game logs and
play-by-play deliveries into typed tables, keeps a season store current by
replacing recently played games, attaches the caller's goal probabilities to
shots, and credits them to shooters, on-ice team-mates and teams in season
and recent-form reports.

Every transform is a ``DataFrame -> DataFrame`` function; reading and writing
happen at the edges (``puckline.sources``) and in the job entry points
(``puckline.jobs``).
"""

from puckline.config import RunConfig

__all__ = ["RunConfig"]
