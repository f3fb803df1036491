"""Every retail job that has reference SQL returns exactly the rows of that
SQL, on a small clean folder and on the folder of odd rows (nulls, repeats,
repeated keys)."""

from __future__ import annotations

import pytest

from storepulse.plans import retail
from tests.compare import assert_matches_sql

PAIRS = {
    "features_sales_join": retail.FEATURES_SALES_JOIN_SQL,
    "retail_wide": retail.RETAIL_WIDE_SQL,
    "join_coverage": retail.JOIN_COVERAGE_SQL,
    "row_counts": retail.ROW_COUNTS_SQL,
    "holiday_flag_conflicts": retail.HOLIDAY_FLAG_CONFLICTS_SQL,
    "sales_without_store_row": retail.SALES_WITHOUT_STORE_ROW_SQL,
    "stores_without_facts": retail.STORES_WITHOUT_FACTS_SQL,
    "describe_wide": retail.DESCRIBE_WIDE_SQL,
    "sales_sum_by_type": retail.SALES_SUM_BY_TYPE_SQL,
    "sales_avg_by_type": retail.SALES_AVG_BY_TYPE_SQL,
    "row_count_by_type": retail.ROW_COUNT_BY_TYPE_SQL,
    "sales_by_date_type": retail.SALES_BY_DATE_TYPE_SQL,
    "sales_by_dept_type": retail.SALES_BY_DEPT_TYPE_SQL,
    "sales_by_date_dept": retail.SALES_BY_DATE_DEPT_SQL,
    "dept_box_stats": retail.DEPT_BOX_STATS_SQL,
    "features_profile_by_store": retail.FEATURES_PROFILE_BY_STORE_SQL,
    "parse_date": retail.PARSE_DATE_SQL,
    "drop_incomplete": retail.DROP_INCOMPLETE_SQL,
    "sales_quarantine": retail.SALES_QUARANTINE_SQL,
    "features_quarantine": retail.FEATURES_QUARANTINE_SQL,
    "stores_conformed": retail.STORES_CONFORMED_SQL,
    "sales_exact_dedup": retail.SALES_EXACT_DEDUP_SQL,
    "sales_latest_version": retail.SALES_LATEST_VERSION_SQL,
    "sales_restatements": retail.SALES_RESTATEMENTS_SQL,
    "late_sales_rows": retail.LATE_SALES_ROWS_SQL,
    "missing_store_weeks": retail.MISSING_STORE_WEEKS_SQL,
    "rfm_activity": retail.RFM_ACTIVITY_SQL,
    "rfm_anchor_date": retail.RFM_ANCHOR_DATE_SQL,
    "rfm_last_activity": retail.RFM_LAST_ACTIVITY_SQL,
    "rfm_recency_detail": retail.RFM_RECENCY_DETAIL_SQL,
    "rfm_recency": retail.RFM_RECENCY_SQL,
    "rfm_frequency": retail.RFM_FREQUENCY_SQL,
    "rfm_monetary": retail.RFM_MONETARY_SQL,
    "rfm_stores": retail.RFM_STORES_SQL,
    "rfm_customers": retail.RFM_CUSTOMERS_SQL,
    "rfm_store_dept": retail.RFM_STORE_DEPT_SQL,
    "rfm_current_stores": retail.RFM_CURRENT_STORES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    table_dir = f"{data_root}/{folder}"
    df = getattr(retail, name)(spark, table_dir)
    assert_matches_sql(df, table_dir, PAIRS[name])


SCORE_PAIRS = {
    "sales_condition_correlations": retail.SALES_CONDITION_CORRELATIONS_SQL,
    "store_type_holiday_lift": retail.STORE_TYPE_HOLIDAY_LIFT_SQL,
    "rfm_quintile_scores": retail.RFM_QUINTILE_SCORES_SQL,
    "rfm_customer_scores": retail.RFM_CUSTOMER_SCORES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SCORE_PAIRS))
def test_scores_match_reference_sql(spark, data_root, folder, name):
    table_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(retail, name)(spark, table_dir), table_dir, SCORE_PAIRS[name])
