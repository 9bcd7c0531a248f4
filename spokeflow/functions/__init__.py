"""Shared column expressions and a lookup join, implemented with Spark built-ins only.

The longer expressions take their operands as SQL strings, usually just a column name. Spark parses such an
expression in one step, whereas the Column API would make a JVM call for each operation.
"""
