"""Scalar and aggregate expressions shared by all jobs.

Each function takes Spark SQL expression strings, usually just column names, and returns one. Strings can be
declared as configuration before a session exists, and a wide projection built from strings costs one JVM
call per column instead of dozens. Everything compiles to built-in functions; there are no UDFs.
"""
