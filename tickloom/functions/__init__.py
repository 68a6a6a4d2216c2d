"""Column expressions that use only Spark built-in functions.

All are independent of the session time zone and ANSI mode, and none raises on invalid data.
"""
