"""SQL fragments shared by the `sql` modules. Lookups are per-row correlated subqueries."""


def band_matches_sql(table: str, value: str) -> str:
    return f"FROM tramo WHERE tabla = '{table}' AND {value} BETWEEN minimo AND maximo"


def code_matches_sql(table: str, code: str) -> str:
    return f"FROM catalogo WHERE tabla = '{table}' AND codigo = {code}"


def single_match_sql(value: str, from_clause: str, default: str = "NULL") -> str:
    return f"(SELECT CASE count(*) WHEN 1 THEN min({value}) ELSE {default} END {from_clause})"


def match_status(from_clause: str) -> str:
    return f"""(SELECT CASE count(*) WHEN 0 THEN 'NO_DATA_FOUND' WHEN 1 THEN 'OK'
                       ELSE 'TOO_MANY_ROWS' END {from_clause})"""


def rounded_product_sql(amount: str, rate: str) -> str:
    return f"round(({amount})::DECIMAL(26,2) * ({rate})::DECIMAL(11,8))"


def strict_sum(value: str) -> str:
    return f"CASE WHEN bool_and({value} IS NOT NULL) THEN sum({value}) END"


def whole_months_sql(start: str, first_of_month: str) -> str:
    """Return SQL for the whole months from `start` to `first_of_month`, truncated toward zero."""
    return f"""(date_diff('month', {start}, {first_of_month})
                - ({start} < {first_of_month} AND day({start}) > 1)::INT)"""


def parse_date_sql(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '[0-9][0-9]?-[0-9][0-9]?-[0-9]{{4}}')
                     AND right({trimmed}, 4) <> '0000'
                    THEN try_strptime({trimmed}, '%d-%m-%Y')::DATE END"""
