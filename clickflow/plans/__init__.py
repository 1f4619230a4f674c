"""Jobs over stored tables: each takes (spark, root) where ``root`` is the
folder holding the tables as ``{name}.parquet``, and returns a DataFrame.

Modules keep, beside each job, DuckDB SQL over the same tables that states
what the job returns; tests compare the two.
"""
