import pytest

from oracle import assert_same

from closebooks import jobs
from closebooks.operators import currency, quality
from closebooks.plans import context, reconciliation, subledgers

CASES = [
    ("conversion_rate_lookup", context.CONVERSION_RATE_LOOKUP_SQL),
    ("latest_rates", currency.LATEST_RATES_SQL),
    ("missing_inverse_pairs", currency.MISSING_INVERSE_PAIRS_SQL),
    ("exchange_rate_extract", currency.EXCHANGE_RATE_EXTRACT_SQL),
    ("ap_open_items", subledgers.AP_OPEN_ITEMS_SQL),
    ("balance_journal_reconciliation", reconciliation.BALANCE_JOURNAL_RECONCILIATION_SQL),
    ("trial_balance_quarantine", quality.TRIAL_BALANCE_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001)
