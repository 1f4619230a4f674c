"""clickflow: clickstream analytics on Spark.

Reads shop events from archives or streams, cleans, weights and deduplicates
them into a date-partitioned refined table, keeps running scores of user
interest and product popularity, computes time-decayed daily history and
answers serving questions (a user's top categories, a category's top products,
the active category list) for all keys at once.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions, shared by batch and Structured Streaming. I/O lives in
``sources`` and ``sinks``; composed jobs live in ``plans`` and ``streaming``.
"""

__all__ = ["config", "schema", "session"]
