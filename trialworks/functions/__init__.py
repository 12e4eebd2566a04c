"""Spark SQL expressions: literals, number parsing, safe arithmetic and tail probabilities.

The helpers take and return SQL strings. Records have dozens of columns, and an expression over
all of them needs one JVM call as a string, versus one call per operator as ``Column`` objects.
"""
