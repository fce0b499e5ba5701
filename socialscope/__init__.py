"""socialscope: social-audience analytics on Spark.

Turns landed JSON pages of a social-network crawler (group members, wall posts,
likes and reposts, user subscriptions, group info, album photos) into typed
tables, audits them for completeness, keeps enter/exit change logs, extends a
seed audience to similar groups, measures campaign conversion and lays out
publishing calendars.  Every job is a DataFrame plan built from Spark's own
functions.
"""

__all__ = ["session", "tables"]
