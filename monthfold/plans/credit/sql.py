"""DuckDB reference SQL for the credit queries."""

CREDIT_CAP_UPDATE = """
WITH limits AS (
    SELECT customer_id, credit_limit AS asked, sentencia > 0 AS changed FROM credito_cambio
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed DESC, seq DESC) = 1)
SELECT customer_id,
       CASE WHEN changed AND asked > cap THEN cap ELSE asked END::DECIMAL(18,2) AS credit_limit,
       changed, (changed AND asked > cap) IS TRUE AS capped
FROM (SELECT *, (SELECT 5 * min(asked) FROM limits WHERE asked > 0) AS cap FROM limits)"""

# The recursive CTE carries a full snapshot of the customer table from one statement to the next.
_CUSTOMER_STATES = """(
WITH RECURSIVE requests AS (
    SELECT *, dense_rank() OVER (ORDER BY sentencia) AS turn FROM credito_cambio
    QUALIFY row_number() OVER (PARTITION BY customer_id, sentencia ORDER BY seq DESC) = 1),
states AS (
    SELECT DISTINCT 0::BIGINT AS turn, customer_id, NULL::DECIMAL(18,2) AS credit_limit,
           NULL::INT AS last_sentencia, false AS capped, 0::BIGINT AS times_capped,
           NULL::DECIMAL(28,2) AS cap, NULL::INT AS sentencia
    FROM requests
    UNION ALL
    SELECT turn, customer_id, CASE WHEN lowered THEN cap ELSE asked END,
           coalesce(sentencia, last_sentencia),
           CASE WHEN sentencia IS NULL THEN capped ELSE lowered END, times_capped + lowered::INT,
           cap, sentencia
    FROM (
        SELECT *, 5 * min(asked) FILTER (asked > 0) OVER () AS cap,
               (sentencia > 0 AND asked > cap) IS TRUE AS lowered
        FROM (
            SELECT s.* EXCLUDE (cap, sentencia) REPLACE (s.turn + 1 AS turn), r.sentencia,
                   CASE WHEN r.seq IS NULL THEN s.credit_limit ELSE r.credit_limit END AS asked
            FROM states s
            LEFT JOIN requests r ON r.customer_id = s.customer_id AND r.turn = s.turn + 1
            WHERE s.turn < (SELECT max(turn) FROM requests))))
FROM states)"""

REPLAYED_CUSTOMERS = f"(FROM {_CUSTOMER_STATES} QUALIFY turn = max(turn) OVER ())"

CREDIT_CAP_BY_STATEMENT = f"""
SELECT sentencia, CASE WHEN sentencia > 0 THEN cap END AS cap,
       count(*) FILTER (capped) AS capped_rows
FROM {_CUSTOMER_STATES} WHERE sentencia IS NOT NULL GROUP BY ALL"""

CREDIT_CAP_REPLAY = f"""
SELECT customer_id, credit_limit, last_sentencia, capped FROM {REPLAYED_CUSTOMERS}"""


def _build_capped_update_sql(table: str, condition: str, new_limit: str) -> str:
    return f"""(
SELECT customer_id, opening_limit, if(lowered, cap, asked)::DECIMAL(18,2) AS credit_limit,
       times_matched + matched::INT AS times_matched, times_capped + lowered::INT AS times_capped
FROM (SELECT *, 5 * min(asked) FILTER (asked > 0) OVER () AS cap,
             (matched AND asked > cap) IS TRUE AS lowered
      FROM (SELECT *, ({condition}) IS TRUE AS matched,
                   if(matched, {new_limit}, credit_limit)::DECIMAL(28,2) AS asked
            FROM {table})))"""


CREDIT_CONDITIONAL_UPDATE = f"""
WITH opening AS (
    SELECT customer_id, credit_limit AS opening_limit, credit_limit,
           min(customer_id) OVER () AS first_id,
           0::BIGINT AS times_matched, 0::BIGINT AS times_capped
    FROM credito_cambio QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1),
one AS {_build_capped_update_sql("opening", "customer_id = first_id", "12000")},
two AS {_build_capped_update_sql("one", "credit_limit BETWEEN 0 AND 5000", "round(credit_limit * 1.5, 2)")},
three AS {_build_capped_update_sql("two", "credit_limit < 0", "500")}
FROM {_build_capped_update_sql("three", "credit_limit >= 12000", "12000")}"""
