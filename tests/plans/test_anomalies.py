import numpy as np

from monthfold.plans.marina.anomalies import flag_readings
from monthfold.plans.marina.queries import odd_readings
from monthfold.plans.marina.sql import READINGS
from tests.cases import READING_COLUMNS
from tests.result_types import assert_declared_types
from tests.support import assert_matches_sql, records


def test_accepted_readings_have_finite_non_negative_estimates(spark, folder):
    flagged_df = odd_readings(spark, folder)
    assert_declared_types(odd_readings, flagged_df)
    assert_matches_sql(
        flagged_df.select("id_lectura"), folder, f"SELECT id_lectura FROM {READINGS}"
    )
    estimates = (
        flagged_df.select("water_estimate", "power_estimate").toPandas().to_numpy()
    )
    assert np.isfinite(estimates).all() and (estimates >= 0).all()


def test_estimates_are_accurate_and_only_outliers_are_flagged(spark, sample_dir):
    pdf = (
        odd_readings(spark, sample_dir)
        .toPandas()
        .astype({"water": float, "power": float})
    )
    by_berth = pdf.groupby("numero_amarre")
    ratios = {}
    for meter in ("water", "power"):
        baseline_error = (pdf[meter] - pdf[meter].median()).abs().median()
        assert (
            pdf[meter] - pdf[f"{meter}_estimate"]
        ).abs().median() < 0.35 * baseline_error
        ratios[meter] = pdf[meter] / by_berth[meter].transform("median")
    is_ok = pdf.flag == "OK"
    has_history = by_berth.flag.transform("size") >= 6
    assert is_ok[has_history & (ratios["water"] > 10)].mean() < 0.02
    is_inlier = ratios["water"].between(0.5, 2) & ratios["power"].between(0.5, 2)
    assert is_ok[has_history & is_inlier].mean() > 0.995


def test_reading_does_not_affect_its_own_estimate(extracts):
    history = [
        (n, 1, "A", f"0{n}-2023", usage, 100)
        for n, usage in enumerate([8, 10, 10, 30], start=1)
    ]
    expected_flags = {
        (10, 100): "OK",
        (51, 900): "LEAK",
        (1, 100): "FAULT",
        (-5, 0): "FAULT",
    }
    estimates = set()
    for meter_values, flag in expected_flags.items():
        rows = records(
            READING_COLUMNS,
            *history,
            (9, 1, "A", "09-2023", *meter_values),
            (10, 2, "B", "x", 0, 0),
        )
        row = flag_readings(extracts(consumo=rows)).where("id_lectura = 9").first()
        assert row.flag == flag
        estimates.add((row.water_estimate, row.power_estimate))
    assert len(estimates) == 1 and np.allclose(*estimates, (10, 100), rtol=0.01)
