"""Column expressions. All run in the JVM and are independent of the session time zone.

Functions named `*_sql` take and return SQL strings, so that DataFrame and SQL jobs share one definition.
"""
