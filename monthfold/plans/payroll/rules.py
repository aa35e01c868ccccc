"""The payroll rule versions: `WITH_SALES` (v1) and `ALL_EMPLOYEES` (v2).

Use `dataclasses.replace` to create variants.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from monthfold.functions.dates import completed_years, nearest_years


@dataclass(frozen=True)
class PayRules:
    # Whether to exclude employees with no orders in the month.
    sellers_only: bool
    # Computes years of service from the hire date and the run date.
    years_of_service: Callable[[Column, Column], Column]
    # Whether the education allowance is paid only if no other employee has the same education code.
    exclusive_education: bool
    # Whether a commission band's null rate is treated as 0 instead of making the pay null.
    missing_rate_is_zero: bool
    # Rating message template, with placeholders for gross pay and the low, middle or high label.
    rating_text: str
    levels: tuple[str, str, str]
    # Note template for failed tenure lookups, with a placeholder for years; None disables notes.
    tenure_note: str | None
    # Whether the error log is numbered in person id order.
    errors_in_order: bool
    # Inclusive gross pay ranges for the low and middle levels. Anything above them is high.
    low_pay: tuple[int, int] = (400_000, 700_000)
    middle_pay: tuple[int, int] = (700_001, 900_000)


WITH_SALES = PayRules(
    sellers_only=True,
    years_of_service=nearest_years,
    exclusive_education=True,
    missing_rate_is_zero=False,
    rating_text="Total haberes: %s. Califica como empleado con salario %s.",
    levels=("bajo", "medio", "alto"),
    tenure_note=None,
    errors_in_order=True,
)

ALL_EMPLOYEES = PayRules(
    sellers_only=False,
    years_of_service=completed_years,
    exclusive_education=False,
    missing_rate_is_zero=True,
    rating_text="Total de haberes %sCalifica como empleado con salario %s.",
    levels=("bajo promedio", "promedio", "SOBRE promedio"),
    tenure_note="Error en la FN_PCT_ANTI al obtener el %% asociado a %s anios de antiguedad.",
    errors_in_order=False,
)
