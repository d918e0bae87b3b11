"""skirmish: game-server statistics on Spark.

Leaderboards, player profiles, match, map, weapon, vehicle and clan reports,
near-duplicate match removal, identity merging, chat and ban-list handling, and
live telemetry (status polls, ping averages, uptime) expressed as DataFrame
jobs that cover every player, match and server at once.
"""

from skirmish.session import build_session, checkpoint_dir
from skirmish.sources.tables import Tables

__all__ = ["Tables", "build_session", "checkpoint_dir"]
