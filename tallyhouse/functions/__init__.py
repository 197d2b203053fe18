"""Column expressions: error-tolerant parsers, string helpers and warehouse arithmetic.

Only built-in Spark functions are used, so rows are never serialized to Python workers.
"""
