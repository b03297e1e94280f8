"""Jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job function takes ``(spark, base_dir)``. Jobs whose operator takes
parameters run it with the example parameters defined next to them, chosen to
exercise the operator on a real catalog. Where a job's result can be stated in
SQL, a DuckDB query over the same tables sits beside it (``*_SQL``) and the
tests compare the two.
"""
