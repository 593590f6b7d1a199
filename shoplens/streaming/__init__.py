"""Structured Streaming jobs.

All of them are running aggregates: per province, word or category since the
start, or per day, window or 5-second batch as well, so that late rows of any age
count where they belong. The totals are kept in Spark's checkpointed state, one
row for each row of the result, and are read from there. Each batch may print or
serve the totals that it changed. A job restarted on the same checkpoint resumes
where it stopped, without losing or repeating any input.
"""
