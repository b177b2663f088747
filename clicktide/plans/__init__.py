"""End-to-end jobs over a directory of tables, each a function of ``(spark, data_dir)``.

A plan wires sources, operators and sinks together and returns a report with monetary values cast to
double. Plans that persist results write to ``work_dir``, which defaults to a new folder in the
shared checkpoint directory. Rerunning with the same ``work_dir`` resumes the previous run.

The ``*_SQL`` constant next to a plan is the equivalent DuckDB reference query. Tests compare the
two results; the plans never execute it.
"""
