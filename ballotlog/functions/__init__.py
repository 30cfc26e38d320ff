"""Column expressions: message rules, timestamps, paths, record parsing and text decoding.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation.
"""
