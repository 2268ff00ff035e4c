from oracle import assert_same

from cumbre.plans import readings as R
from cumbre.plans.reference_sql import reference_sql


def test_clean_readings_matches_sql(spark, root):
    assert_same(R.clean_readings(spark, root), root, reference_sql("clean_readings"))


def test_rejected_lines_matches_sql(spark, root):
    assert_same(R.rejected_lines(spark, root), root, reference_sql("rejected_lines"))


def test_every_line_is_kept_or_rejected(spark, root):
    from cumbre.sources.tables import read_table

    n = read_table(spark, root, "logger_rows").count()
    assert R.clean_readings(spark, root).count() + R.rejected_lines(spark, root).count() == n
