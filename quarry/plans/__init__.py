"""Jobs: each binds operators to the raw tables under a base folder.

Every job is a function ``(spark, base) -> DataFrame`` that reads the
tables it needs from ``base`` and returns its result lazily (callers
decide when to act on it).
"""
