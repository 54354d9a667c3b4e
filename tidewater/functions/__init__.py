"""Column expressions: tokenizers, time windows, message decoders and text layouts.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it runs inside
whole-stage code generation on the JVM and works the same on batch and streaming frames.
"""
