"""Report jobs agree with their reference SQL, row for row, on clean and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck_views, table_dir
from lakeledger.plans import reports
from lakeledger.streaming import transactions

CASES = [
    (reports.overdraft_breaches, reports.OVERDRAFT_BREACHES_SQL),
    (reports.dormant_accounts, reports.DORMANT_ACCOUNTS_SQL),
    (reports.loan_portfolio_summary, reports.LOAN_PORTFOLIO_SUMMARY_SQL),
    (reports.transfer_counterparties, reports.TRANSFER_COUNTERPARTIES_SQL),
    (reports.card_limit_breaches, reports.CARD_LIMIT_BREACHES_SQL),
    (reports.top_clients_monthly, reports.TOP_CLIENTS_MONTHLY_SQL),
    (reports.atm_terminal_activity, reports.ATM_TERMINAL_ACTIVITY_SQL),
    (reports.mobile_usage_summary, reports.MOBILE_USAGE_SUMMARY_SQL),
    (reports.alert_resolution_times, reports.ALERT_RESOLUTION_TIMES_SQL),
    (reports.transfer_latency_stats, reports.TRANSFER_LATENCY_STATS_SQL),
    (reports.monthly_account_statement, reports.MONTHLY_ACCOUNT_STATEMENT_SQL),
    (reports.account_running_balance, reports.ACCOUNT_RUNNING_BALANCE_SQL),
    (reports.velocity_features_24h, reports.VELOCITY_FEATURES_24H_SQL),
    (reports.amount_outliers, reports.AMOUNT_OUTLIERS_SQL),
    (reports.merchant_ranking, reports.MERCHANT_RANKING_SQL),
    (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    (reports.client_identity_duplicates, reports.CLIENT_IDENTITY_DUPLICATES_SQL),
    (reports.fx_to_xof, reports.FX_TO_XOF_SQL),
    (reports.client_360, reports.CLIENT_360_SQL),
    (reports.alert_transaction_reconciliation, reports.ALERT_TRANSACTION_RECONCILIATION_SQL),
    (reports.masked_card_export, reports.MASKED_CARD_EXPORT_SQL),
    (reports.loan_position, reports.LOAN_POSITION_SQL),
    (reports.star_transactions, reports.STAR_TRANSACTIONS_SQL),
    (reports.payment_summary, reports.PAYMENT_SUMMARY_SQL),
    (reports.orphan_report, reports.ORPHAN_REPORT_SQL),
    (reports.transfer_summary, reports.TRANSFER_SUMMARY_SQL),
    (reports.account_mix, reports.ACCOUNT_MIX_SQL),
    (reports.client_summary, reports.CLIENT_SUMMARY_SQL),
    (reports.transaction_trend, reports.TRANSACTION_TREND_SQL),
    (reports.card_holders, reports.CARD_HOLDERS_SQL),
    (reports.ledger_postings, reports.LEDGER_POSTINGS_SQL),
    (reports.rejection_drift, reports.REJECTION_DRIFT_SQL),
    (reports.apply_source_defaults, reports.APPLY_SOURCE_DEFAULTS_SQL),
    (reports.burst_activity_alerts, transactions.BURST_ACTIVITY_ALERTS_SQL),
    (reports.high_amount_alerts, transactions.HIGH_AMOUNT_ALERTS_SQL),
    (reports.gold_model_tests, reports.GOLD_MODEL_TESTS_SQL),
    (reports.run_source_suites, reports.RUN_SOURCE_SUITES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = table_dir(folder)
    assert_same(job(spark, path), duck_views(path), sql)
