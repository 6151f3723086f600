"""Pure-Python reference implementations of the queries, sharing no code with the library.

Each function named after a query takes the tables as lists of dicts and returns the expected rows.
"""
