"""Builders for scalar and aggregate SQL expressions.

Builders take and return Spark SQL strings. The gold tables use hundreds of expressions, and a string needs one JVM call
whereas the equivalent ``Column`` tree needs one call per node. Wrap an expression in ``expr`` to get a ``Column``.
"""
