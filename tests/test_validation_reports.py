import pytest

from tidemark.plans import validation_reports as vr
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (vr.run_latest_validation, vr.LATEST_VALIDATION_SQL),
    (vr.run_last_day_validations, vr.LAST_DAY_VALIDATIONS_SQL),
    (vr.run_validation_failures, vr.VALIDATION_FAILURES_SQL),
    (vr.run_validation_trend, vr.VALIDATION_TREND_SQL),
    (vr.run_persistent_failures, vr.PERSISTENT_FAILURES_SQL),
    (vr.run_completeness_report, vr.COMPLETENESS_REPORT_SQL),
    (vr.run_validation_summary, vr.VALIDATION_SUMMARY_SQL),
    (vr.run_validation_lag, vr.VALIDATION_LAG_SQL),
    (vr.run_validation_coverage, vr.VALIDATION_COVERAGE_SQL),
    (vr.run_latest_checksums, vr.LATEST_CHECKSUMS_SQL),
    (vr.run_checksum_failures, vr.CHECKSUM_FAILURES_SQL),
    (vr.run_quality_scorecard, vr.QUALITY_SCORECARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, runner, sql, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(runner(spark, root)), duck_rows(duck(root), sql))
