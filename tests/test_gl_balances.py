from pyspark.sql import functions as F

from oracle import assert_same

from closebooks.plans.gl_balances import GL_BALANCE_EXTRACT_SQL, gl_balance_extract


def test_gl_balance_extract_matches_sql(tables, sf001):
    assert_same(gl_balance_extract(tables), GL_BALANCE_EXTRACT_SQL, sf001)


def test_gl_balance_extract_key_unique(tables):
    df = gl_balance_extract(tables)
    keys = ["ledger_id", "period_name", "segment1", "natural_account", "accountdescription", "ccy3"]
    assert df.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0
