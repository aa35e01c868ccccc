from dataclasses import replace
from datetime import date

import pytest

from monthfold import Store
from monthfold.plans.close import month_end
from monthfold.plans.close.month_end import JOBS, CloseParameters, close_month
from tests.support import to_multiset, bands

PARAMETERS = CloseParameters.for_month("02-2024", exchange_rate=840)
PEOPLE = {
    "socio": [{"rut_socio": "A", "fecha_ingreso": date(2000, 1, 1)}],
    "empleado": [{"id_empleado": 1, "run_empleado": "1-9", "sueldo_base": 500000}],
}
RATING_BAND = bands("rango_consumo", "etiqueta", (0, 0, "NONE"))
COMMISSION_BAND = bands("porcentaje_comision_venta", "tasa", (0, 0, 1))


def release_numbers(spark, output_dir):
    return {job: Store(spark, output_dir / job).snapshot().number for job in JOBS}


def test_for_month_formats_period_for_each_job():
    day = date(2024, 3, 1)
    assert PARAMETERS == CloseParameters(
        "022024", "02/2024", 840, "022024", day, "02-2024", day
    )


def test_failures_are_isolated_and_only_failed_jobs_are_retried(
    spark, extracts, tmp_path
):
    invalid_params = replace(PARAMETERS, sales_period="February")
    run_log_df = close_month(
        extracts(tramo=RATING_BAND, **PEOPLE), tmp_path, invalid_params
    )

    errors = {
        row.job: row.problem for row in run_log_df.filter("NOT published").collect()
    }
    assert "MMYYYY" in errors.pop("sales") and list(errors) == ["payroll"]
    assert release_numbers(spark, tmp_path) == {
        "sales": 0,
        "hotel": 1,
        "payroll": 0,
        "marina": 1,
    }

    fixed_source = extracts(tramo=RATING_BAND + COMMISSION_BAND, **PEOPLE)
    run_log_df = close_month(fixed_source, tmp_path, PARAMETERS)

    assert to_multiset(run_log_df, "published") == {(True,): 12}
    assert release_numbers(spark, tmp_path) == dict.fromkeys(JOBS, 1)
    assert to_multiset(
        run_log_df.filter("job = 'payroll'"), "output", "row_count"
    ) == to_multiset([("detail", 1), ("derived", 1), ("errors", 2)])


def test_completed_job_is_not_rerun_if_interrupted_before_logging(
    extracts, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    source = extracts(tramo=RATING_BAND, **PEOPLE)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(month_end, "_entries", interrupt)
        close_month(source, tmp_path, PARAMETERS, only=["marina"])

    run_log_df = close_month(source, tmp_path, PARAMETERS, only=["marina"])

    assert to_multiset(run_log_df, "output", "row_count") == to_multiset(
        [("detail", 1), ("derived", 1), ("errors", 0)]
    )
