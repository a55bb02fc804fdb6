"""Column expressions: dates, buckets and labels, hashing, and distribution functions.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it runs inside
whole-stage code generation on the executors.
"""
