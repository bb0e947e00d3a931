"""tidemark: event counting over time on Spark.

Validates and ingests JSON event submissions, limits clients with a sliding
window, keeps hourly and daily count rollups, answers range and trailing
24-hour queries from rollups plus the newest raw events, and expires old raw
events while keeping their aggregates.
"""

from tidemark.session import configure, local_session

__all__ = ["configure", "local_session"]
