"""worklens: multi-tenant work-management analytics on Spark.

Reports, rosters, ranked feeds, usage billing, rule-checked bulk changes and
change-feed driven counters for every tenant at once, written with the
DataFrame API, Spark SQL and Structured Streaming.
"""

from worklens.session import build_session, cluster_conf, work_dir

__all__ = ["build_session", "cluster_conf", "work_dir"]
