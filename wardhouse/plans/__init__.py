"""Jobs and reports exposed as `(spark, data_dir)` functions that run on a snapshot (a directory of exported tables).

Plans never modify the snapshot. Any writes go to a new, isolated warehouse, so a plan can be used to dry-run a job
or preview its output. Where the result can be expressed in SQL, a reference DuckDB query is defined next to the
plan, and the tests compare the two.
"""
