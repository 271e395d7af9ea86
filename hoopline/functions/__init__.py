"""Column expressions built as Spark SQL strings.

Each helper takes and returns SQL, so a wide projection is sent to Spark as one string per column
rather than one Py4J call per operator. Only built-in functions are used; there are no UDFs.
"""
