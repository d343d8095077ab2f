"""Spark-native sentiment analytics over tables of short social-media messages.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
end-to-end jobs over a folder of tables (``plans``) and Structured Streaming
jobs (``streaming``).
"""

__version__ = "0.1.0"
