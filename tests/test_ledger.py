import pytest

from tidemark.plans import ledger
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (ledger.run_current_journal_lines, ledger.CURRENT_JOURNAL_LINES_SQL),
    (ledger.run_ledger_lines, ledger.LEDGER_LINES_SQL),
    (ledger.run_tax_per_line, ledger.TAX_PER_LINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ledger_step_matches_sql(spark, runner, sql, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(runner(spark, root)), duck_rows(duck(root), sql))
