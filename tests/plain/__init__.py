"""Plain Python reference implementations of every exact query, evaluated row by row and run by run.

These implementations share no code with the library and are written to be easy to verify. Each takes
the input tables as lists of rows and yields result tuples in the query's column order.
"""
