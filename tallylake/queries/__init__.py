"""Every job and report as a function of a session and the folder that holds the input tables.

Jobs that write do so into a new dataset in scratch space and return what they wrote. To keep the
output, call the job in ``tallylake.plans`` or ``tallylake.streaming`` with a dataset of your own.
The ``*_sql`` modules state some results in plain DuckDB SQL, as an independent check.
"""
