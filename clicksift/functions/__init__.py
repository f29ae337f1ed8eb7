"""Column-expression building blocks.

Everything here returns a ``pyspark.sql.Column`` made only of built-in
Spark expressions, so it runs inside the JVM (most of it inside
whole-stage code generation) and works unchanged on streaming frames.
"""
