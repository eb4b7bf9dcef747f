"""Ready-made queries and jobs over a folder of input tables.

Every function here takes ``(spark, base)`` where ``base`` is the folder holding the input tables,
plus keyword parameters with defaults, and returns a DataFrame. Jobs additionally write their
tables under the session's output root (see ``leakaudit.session.output_root``).
"""
