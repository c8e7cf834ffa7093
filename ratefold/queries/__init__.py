"""Ready-made questions and jobs, each a function of a session and a folder of input tables.

They apply the operators with their default settings. Those that write do so in this run's scratch
folder; to keep the output, call the job in `ratefold.plans` or `ratefold.streaming` with a path.
Each `*_sql` module states the same results in DuckDB SQL, and the tests compare the two.

Some take further paths. `output` is a folder that keeps the tables, models and stream state that
the query writes; without it they last as long as the run. `splits` and `model` name what an
earlier `write_splits` or `fit_regularized` left there, to be used instead of drawing or fitting.
"""
