"""courtside: league analytics on Spark DataFrames.

Raw league files (teams, rosters, games, box scores, standings, prediction
requests) are loaded into clean keyed tables, profiled, ranked and used for
matchup predictions.  Every job is a composition of DataFrame operations, so
the same code runs on a laptop session or a large cluster.
"""

import sys

from pyspark import cloudpickle

from courtside.session import build_session, new_run_dir, work_dir

# Python functions of this package that run inside tasks (grouped pandas
# steps) travel by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir", "new_run_dir"]
