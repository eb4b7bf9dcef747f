import pytest

from leakaudit.plans import history
from leakaudit.plans import history_sql
from tests.oracle import diff, spark_rows, sql_rows

CASES = [
    ("parse_change_log", history.parse_change_log, history_sql.PARSE_CHANGE_LOG_SQL),
    ("explode_changes", history.explode_changes, history_sql.EXPLODE_CHANGES_SQL),
    ("filter_changes", history.filter_changes, history_sql.FILTER_CHANGES_SQL),
    ("resolve_contents", history.resolve_contents, history_sql.RESOLVE_CONTENTS_SQL),
    ("quarantine_inputs", history.quarantine_inputs, history_sql.QUARANTINE_INPUTS_SQL),
    ("files_scanned", history.files_scanned, history_sql.FILES_SCANNED_SQL),
    ("branch_counts", history.branch_counts, history_sql.BRANCH_COUNTS_SQL),
    ("repo_sizes", history.repo_sizes, history_sql.REPO_SIZES_SQL),
    ("commit_activity_by_month", history.commit_activity_by_month, history_sql.COMMIT_ACTIVITY_BY_MONTH_SQL),
    ("blob_reuse_stats", history.blob_reuse_stats, history_sql.BLOB_REUSE_STATS_SQL),
    ("pseudonymize_authors", history.pseudonymize_authors, history_sql.PSEUDONYMIZE_AUTHORS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    df = query(spark, base)
    got = spark_rows(df, df.columns)
    want = sql_rows(base, sql, df.columns)
    assert got == want, diff(got, want)
