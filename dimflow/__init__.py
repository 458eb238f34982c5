"""dimflow: keep dimension tables in step with a change-data-capture feed, on Spark.

The feed is a topic of JSON row changes. Rules that arrive in the same feed
route each source table to a sink table; the sync creates, rebuilds and
drops sink tables as rules change and applies cell-level upserts and row
deletes. Every step is a DataFrame transform shared by batch jobs and
Structured Streaming.
"""
