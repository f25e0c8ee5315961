"""Column expressions built only from Spark's native functions.

Every function here takes and returns ``Column`` objects, so it runs inside
whole-stage code generation and never moves rows into Python.
"""
