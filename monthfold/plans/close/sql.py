"""DuckDB reference queries for the month-end close audit record and the error history."""

from monthfold.plans.hotel import sql as hotel
from monthfold.plans.marina import sql as marina
from monthfold.plans.payroll import sql as payroll
from monthfold.plans.sales import sql as sales


def _entries(job: str, detail: str, derived: str, errors: str, blocking: str) -> str:
    return f"""
SELECT '{job}' AS job, output, published, CASE WHEN published THEN n ELSE 0 END AS row_count
FROM (SELECT 'detail' AS output, count(*) AS n FROM ({detail})
      UNION ALL SELECT 'derived', count(*) FROM ({derived})
      UNION ALL SELECT 'errors', count(*) FROM ({errors})),
     (SELECT count(*) = 0 AS published FROM ({detail}) WHERE {blocking})"""


MONTH_END_CLOSE = " UNION ALL ".join(
    [
        _entries(
            "sales",
            sales.ORDER_COMMISSIONS,
            sales.SELLER_COMMISSION_TOTALS,
            sales.UNNUMBERED_COMMISSION_ERRORS,
            blocking="false",
        ),
        _entries(
            "hotel",
            hotel.GUEST_BILLING,
            hotel.GUEST_LOYALTY_POINTS,
            hotel.UNNUMBERED_BILLING_ERRORS,
            blocking="consumption_discount IS NULL",
        ),
        _entries(
            "payroll",
            payroll.PAYROLL_ALL_EMPLOYEES,
            payroll.PAY_RATINGS_ALL_EMPLOYEES,
            payroll.UNNUMBERED_PAYROLL_ERRORS,
            blocking="commission IS NULL",
        ),
        _entries(
            "marina",
            marina.FEBRUARY_SUMMARIES,
            marina.MEMBER_RATINGS,
            "SELECT 1 WHERE false",
            blocking="tenure IS NULL OR rating IS NULL",
        ),
    ]
)

UNNUMBERED_ERROR_HISTORY = f"""
SELECT 'sales' AS job, month_start, id_orden::VARCHAR AS subject, routine, status
FROM ({sales.MONTHLY_COMMISSION_ERRORS})
UNION ALL
SELECT 'hotel', month_start, id_huesped::VARCHAR, routine, status
FROM ({hotel.MONTHLY_BILLING_ERRORS})
ANTI JOIN (FROM {hotel.BILLS_IN_DOLLARS} WHERE consumption_discount IS NULL) USING (month_start)
UNION ALL
SELECT 'payroll', month_start, run_empleado, routine, status
FROM ({payroll.MONTHLY_PAYROLL_ERRORS})
ANTI JOIN (FROM {payroll.PAY_HISTORY} WHERE commission IS NULL) USING (month_start)"""
