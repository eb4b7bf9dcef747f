import pytest

from leakaudit.plans import scans
from leakaudit.plans import scans_sql
from tests.oracle import diff, spark_rows, sql_rows

CASES = [
    ("scan_results", scans.scan_results, scans_sql.SCAN_RESULTS_SQL),
    ("dedupe_scan_outputs", scans.dedupe_scan_outputs, scans_sql.DEDUPE_SCAN_OUTPUTS_SQL),
    ("read_scan_outputs", scans.read_scan_outputs, scans_sql.READ_SCAN_OUTPUTS_SQL),
    ("daily_totals", scans.daily_totals, scans_sql.DAILY_TOTALS_SQL),
    ("previous_day", scans.previous_day, scans_sql.PREVIOUS_DAY_SQL),
    ("run_summary", scans.run_summary, scans_sql.RUN_SUMMARY_SQL),
    ("scan_throughput_daily", scans.scan_throughput_daily, scans_sql.SCAN_THROUGHPUT_DAILY_SQL),
    ("scan_failure_rates", scans.scan_failure_rates, scans_sql.SCAN_FAILURE_RATES_SQL),
    ("summary_ledger", scans.summary_ledger, scans_sql.SUMMARY_LEDGER_SQL),
    ("normalize_findings", scans.normalize_findings, scans_sql.NORMALIZE_FINDINGS_SQL),
    ("finding_trends", scans.finding_trends, scans_sql.FINDING_TRENDS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    df = query(spark, base)
    got = spark_rows(df, df.columns)
    want = sql_rows(base, sql, df.columns)
    assert got == want, diff(got, want)
