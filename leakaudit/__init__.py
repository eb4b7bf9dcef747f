"""leakaudit: a PySpark engine that audits repository history for leaked credentials and personal data.

The library works on tables a team already holds (exported git logs and objects, branch listings,
saved search responses, scanner outputs, archived Markdown reports and a rule table) and expresses
every step as DataFrame operations: detection and masking run inside one scan stage, history is
re-assembled with joins and bucketed windows, and results roll up into per-repository, per-run and
per-day tables and reports.
"""

__all__ = ["session"]
