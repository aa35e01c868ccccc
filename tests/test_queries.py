"""Validate each built-in query against equivalent reference SQL run in another engine."""

import pytest

from monthfold.plans.close import queries as close
from monthfold.plans.close import sql as close_sql
from monthfold.plans.credit import queries as credit
from monthfold.plans.credit import sql as credit_sql
from monthfold.plans.hotel import queries as hotel
from monthfold.plans.hotel import sql as hotel_sql
from monthfold.plans.marina import queries as marina
from monthfold.plans.marina import sql as marina_sql
from monthfold.plans.payroll import queries as payroll
from monthfold.plans.payroll import sql as payroll_sql
from monthfold.plans.quality import queries as quality
from monthfold.plans.quality import sql as quality_sql
from monthfold.plans.sales import queries as sales
from monthfold.plans.sales import sql as sales_sql
from monthfold.plans.sql_functions import queries as functions
from monthfold.plans.sql_functions import sql as functions_sql
from monthfold.plans.staff import queries as staff
from monthfold.plans.staff import sql as staff_sql
from monthfold.streaming import queries as streams
from monthfold.streaming import sql as streams_sql
from tests.result_types import assert_declared_types
from tests.support import assert_matches_sql

EXACT_CASES = [
    (sales.order_commissions, sales_sql.ORDER_COMMISSIONS),
    (sales.seller_commission_totals, sales_sql.SELLER_COMMISSION_TOTALS),
    (sales.commission_refresh, sales_sql.COMMISSION_REFRESH),
    (sales.commission_backfill, sales_sql.COMMISSION_BACKFILL),
    (sales.commission_restatement, sales_sql.COMMISSION_RESTATEMENT),
    (sales.seller_totals_increment, sales_sql.SELLER_TOTALS_INCREMENT),
    (sales.strict_store_lookup, sales_sql.STRICT_STORE_LOOKUP),
    (sales.assign_order_numbers, sales_sql.ASSIGN_ORDER_NUMBERS),
    (sales.sales_total_by_load, sales_sql.SALES_TOTAL_BY_LOAD),
    (sales.order_reconciliation, sales_sql.ORDER_RECONCILIATION),
    (sales.allowance_band_coverage, sales_sql.ALLOWANCE_BAND_COVERAGE),
    (sales.top_sellers_by_store, sales_sql.TOP_SELLERS_BY_STORE),
    (sales.order_value_ranks, sales_sql.ORDER_VALUE_RANKS),
    (hotel.guest_billing, hotel_sql.GUEST_BILLING),
    (hotel.guest_loyalty_points, hotel_sql.GUEST_LOYALTY_POINTS),
    (hotel.guest_points_upsert, hotel_sql.GUEST_POINTS_UPSERT),
    (hotel.guest_billing_backfill, hotel_sql.GUEST_BILLING_BACKFILL),
    (hotel.guest_repeat_charges, hotel_sql.GUEST_REPEAT_CHARGES),
    (hotel.reservation_billing_audit, hotel_sql.RESERVATION_BILLING_AUDIT),
    (hotel.room_nights, hotel_sql.ROOM_NIGHTS),
    (hotel.tour_revenue_by_agency, hotel_sql.TOUR_REVENUE_BY_AGENCY),
    (payroll.payroll_with_sales, payroll_sql.PAYROLL_WITH_SALES),
    (payroll.payroll_all_employees, payroll_sql.PAYROLL_ALL_EMPLOYEES),
    (payroll.pay_ratings_with_sales, payroll_sql.PAY_RATINGS_WITH_SALES),
    (payroll.pay_ratings_all_employees, payroll_sql.PAY_RATINGS_ALL_EMPLOYEES),
    (payroll.payroll_with_sales_errors, payroll_sql.PAYROLL_WITH_SALES_ERRORS),
    (payroll.payroll_sorted_export, payroll_sql.PAYROLL_SORTED_EXPORT),
    (payroll.payroll_backfill, payroll_sql.PAYROLL_BACKFILL),
    (payroll.payroll_after_changes, payroll_sql.PAYROLL_AFTER_CHANGES),
    (payroll.payroll_version_diff, payroll_sql.PAYROLL_VERSION_DIFF),
    (payroll.payroll_cost_by_store, payroll_sql.PAYROLL_COST_BY_STORE),
    (payroll.seller_monthly_sales, payroll_sql.SELLER_MONTHLY_SALES),
    (payroll.late_order_adjustments, payroll_sql.LATE_ORDER_ADJUSTMENTS),
    (payroll.payroll_back_pay, payroll_sql.PAYROLL_BACK_PAY),
    (marina.member_summary, marina_sql.MEMBER_SUMMARY),
    (marina.member_ratings, marina_sql.MEMBER_RATINGS),
    (marina.member_summary_backfill, marina_sql.MEMBER_SUMMARY_BACKFILL),
    (marina.marina_load, marina_sql.MARINA_LOAD),
    (marina.reading_insert_new, marina_sql.READING_INSERT_NEW),
    (marina.reading_corrections_upsert, marina_sql.READING_CORRECTIONS_UPSERT),
    (marina.berth_count_classes, marina_sql.BERTH_COUNT_CLASSES),
    (marina.berth_dates_parse, marina_sql.BERTH_DATES_PARSE),
    (marina.zone_consumption, marina_sql.ZONE_CONSUMPTION),
    (marina.missing_readings, marina_sql.MISSING_READINGS),
    (marina.member_rating_moves, marina_sql.MEMBER_RATING_MOVES),
    (marina.member_sharing_groups, marina_sql.MEMBER_SHARING_GROUPS),
    (staff.employee_changes_apply, staff_sql.EMPLOYEE_CHANGES_APPLY),
    (staff.employee_update_audit, staff_sql.EMPLOYEE_UPDATE_AUDIT),
    (staff.employee_hire_intake, staff_sql.EMPLOYEE_HIRE_INTAKE),
    (staff.employee_leaver_archive, staff_sql.EMPLOYEE_LEAVER_ARCHIVE),
    (staff.team_view_insert, staff_sql.TEAM_VIEW_INSERT),
    (staff.salary_update_where, staff_sql.SALARY_UPDATE_WHERE),
    (staff.unpaid_employee_delete, staff_sql.UNPAID_EMPLOYEE_DELETE),
    (staff.staff_statement_audit, staff_sql.STAFF_STATEMENT_AUDIT),
    (staff.staff_merges_by_delivery, staff_sql.STAFF_MERGES_BY_DELIVERY),
    (staff.headcount_by_statement, staff_sql.HEADCOUNT_BY_STATEMENT),
    (staff.change_feed_breaks, staff_sql.CHANGE_FEED_BREAKS),
    (staff.staff_net_changes, staff_sql.STAFF_NET_CHANGES),
    (staff.salary_history, staff_sql.SALARY_HISTORY),
    (staff.orders_after_leaving, staff_sql.ORDERS_AFTER_LEAVING),
    (credit.credit_cap_update, credit_sql.CREDIT_CAP_UPDATE),
    (credit.credit_cap_replay, credit_sql.CREDIT_CAP_REPLAY),
    (credit.credit_cap_by_statement, credit_sql.CREDIT_CAP_BY_STATEMENT),
    (credit.credit_conditional_update, credit_sql.CREDIT_CONDITIONAL_UPDATE),
    (quality.duplicate_keys, quality_sql.DUPLICATE_KEYS),
    (quality.orphan_references, quality_sql.ORPHAN_REFERENCES),
    (quality.missing_required_values, quality_sql.MISSING_REQUIRED_VALUES),
    (quality.overlong_text, quality_sql.OVERLONG_TEXT),
    (quality.faulty_lookup_codes, quality_sql.FAULTY_LOOKUP_CODES),
    (functions.member_figures_in_sql, functions_sql.MEMBER_FIGURES),
    (functions.order_figures_in_sql, functions_sql.ORDER_FIGURES),
    (functions.guest_figures_in_sql, functions_sql.GUEST_FIGURES),
    (functions.employee_figures_in_sql, functions_sql.EMPLOYEE_FIGURES),
    (functions.strict_function_calls, functions_sql.STRICT_FUNCTION_CALLS),
    (close.month_end_close, close_sql.MONTH_END_CLOSE),
    (streams.stream_order_commissions, streams_sql.STREAM_ORDER_COMMISSIONS),
    (streams.stream_seller_totals, streams_sql.STREAM_SELLER_TOTALS),
    (streams.stream_sales_total, streams_sql.STREAM_SALES_TOTAL),
    (streams.stream_employee_audit, streams_sql.STREAM_EMPLOYEE_AUDIT),
    (streams.stream_employee_table, streams_sql.STREAM_EMPLOYEE_TABLE),
    (streams.stream_headcount, streams_sql.STREAM_HEADCOUNT),
    (streams.stream_salary_bill, streams_sql.STREAM_SALARY_BILL),
    (streams.stream_member_consumption, streams_sql.STREAM_MEMBER_CONSUMPTION),
]

ERROR_LOG_CASES = [
    (sales.order_commission_errors, sales_sql.UNNUMBERED_COMMISSION_ERRORS),
    (hotel.guest_billing_errors, hotel_sql.UNNUMBERED_BILLING_ERRORS),
    (payroll.payroll_all_employees_errors, payroll_sql.UNNUMBERED_PAYROLL_ERRORS),
    (streams.stream_order_errors, sales_sql.MONTHLY_COMMISSION_ERRORS),
    (functions.function_fallback_log, functions_sql.UNNUMBERED_FALLBACKS),
]

APPROXIMATE_QUERIES = [
    sales.order_amount_quantiles,
    sales.seller_sales_forecast,
    hotel.distinct_guests_by_month,
    marina.reading_estimates,
    marina.unread_berth_estimates,
    marina.consumption_band_fit,
]

# Queries whose plans change most on large tables, and those that must return rows for empty input.
SKEW_PRONE_QUERIES = {
    sales.order_reconciliation,
    sales.strict_store_lookup,
    hotel.reservation_billing_audit,
    credit.credit_cap_update,
    marina.marina_load,
    marina.member_sharing_groups,
    marina.reading_insert_new,
    marina.zone_consumption,
    staff.orders_after_leaving,
}
NEVER_EMPTY_QUERIES = {
    sales.commission_refresh,
    payroll.payroll_cost_by_store,
    close.month_end_close,
    streams.stream_headcount,
    streams.stream_sales_total,
}


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        "query, sql", cases, ids=[query.__name__ for query, _ in cases]
    )


@parametrize_queries(EXACT_CASES)
def test_query_matches_sql(spark, folder, query, sql):
    result_df = query(spark, folder)
    assert_declared_types(query, result_df)
    assert_matches_sql(result_df, folder, sql)


@parametrize_queries([case for case in EXACT_CASES if case[0] in SKEW_PRONE_QUERIES])
def test_query_matches_sql_with_large_table_plan(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@parametrize_queries([case for case in EXACT_CASES if case[0] in NEVER_EMPTY_QUERIES])
def test_query_matches_sql_on_empty_tables(spark, extracts, query, sql):
    empty_tables_dir = extracts().folder
    assert_matches_sql(query(spark, empty_tables_dir), empty_tables_dir, sql)


@parametrize_queries(ERROR_LOG_CASES)
def test_error_log_matches_sql_and_has_sequential_ids(spark, folder, query, sql):
    log_df = query(spark, folder)
    assert_declared_types(query, log_df)
    assert_matches_sql(log_df.drop("error_id"), folder, sql)
    ids = sorted(row.error_id for row in log_df.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_backfill_error_log_matches_sql_and_has_sequential_ids_per_job_and_month(
    spark, folder
):
    log_df = close.backfill_error_log(spark, folder)
    assert_declared_types(close.backfill_error_log, log_df)
    assert_matches_sql(
        log_df.drop("error_id"), folder, close_sql.UNNUMBERED_ERROR_HISTORY
    )
    for _, ids in log_df.toPandas().groupby(["job", "month_start"]).error_id:
        assert sorted(ids) == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES, ids=lambda query: query.__name__)
def test_approximate_query_returns_declared_types(spark, awkward_dir, query):
    assert_declared_types(query, query(spark, awkward_dir))


def test_member_summary_rerun_logs_error_for_every_member(spark, folder):
    log_df = marina.member_summary_rerun(spark, folder)
    assert_declared_types(marina.member_summary_rerun, log_df)
    comparable_df = log_df.drop("error_id", "technical_error", "failed_statement")
    assert_matches_sql(comparable_df, folder, marina_sql.REPEATED_SUMMARIES)
    for entry in log_df.collect():
        assert 0 < len(entry.technical_error) <= 500
        assert 0 < len(entry.failed_statement) <= 500
