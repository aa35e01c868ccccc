"""Data quality checks of the extracts against their constraints. Each returns the violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators.constraints import (
    find_missing_values,
    find_orphan_keys,
    find_overlong_values,
    find_duplicate_keys,
)
from monthfold.operators.joins import attach_aggregates, union_with_label
from monthfold.plans.marina.load import TABLE_CONSTRAINTS
from monthfold.sources.extracts import Extracts

# Primary keys whose uniqueness is not guaranteed in the extracts.
PRIMARY_KEYS = {
    "orden": ["id_orden"],
    "embarcacion": TABLE_CONSTRAINTS["embarcacion"].key,
    "consumo": TABLE_CONSTRAINTS["consumo"].key,
    "catalogo": ["tabla", "codigo"],
}

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "orden": {"id_empleado": "empleado"},
    "reserva": {"id_huesped": "huesped"},
    **{
        name: constraints.parents
        for name, constraints in TABLE_CONSTRAINTS.items()
        if constraints.parents
    },
}

# Catalogue lookup table -> (referencing extract, SQL expression that selects its codes).
LOOKUP_CODE_REFERENCES = {
    "status": ("empleado", "id_status"),
    "tienda": ("empleado", "id_tienda"),
    "porcentaje_escolaridad": ("empleado", "cod_escolaridad"),
    "agencia": ("huesped", "id_agencia"),
    "tour": ("huesped", "explode(tours.id_tour)"),
    "habitacion": ("reserva", "explode(habitaciones)"),
    "zona": ("amarre", "letra_zona"),
}


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key values that occur in multiple rows, including exact duplicates."""
    source, violations = Extracts(spark, data_dir), {}
    for table_name, primary_key in PRIMARY_KEYS.items():
        key_columns = [
            F.col(column).cast("string").alias(f"key_{n}")
            for n, column in enumerate(primary_key, 1)
        ]
        violations[table_name] = find_duplicate_keys(
            source.table(table_name), primary_key
        ).select(*key_columns, "row_count")
    return union_with_label("table_name", violations).select(
        "table_name", "key_1", "key_2", "key_3", "row_count"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values that have no matching parent row."""
    source, violations = Extracts(spark, data_dir), {}
    for child, parents in FOREIGN_KEYS.items():
        orphans_by_column = {
            column: find_orphan_keys(
                source.table(child), column, _read_parent_keys(source, parent, column)
            )
            for column, parent in parents.items()
        }
        violations[child] = union_with_label("column_name", orphans_by_column)
    return union_with_label("table_name", violations)


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each required value that is missing from a meter reading."""
    constraints = TABLE_CONSTRAINTS["consumo"]
    readings = Extracts(spark, data_dir).table("consumo")
    return find_missing_values(
        readings, "id_lectura", [*constraints.key, *constraints.required]
    )


def overlong_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in the marina tables that exceed their declared column width."""
    source, violations = Extracts(spark, data_dir), {}
    for table_name, constraints in TABLE_CONSTRAINTS.items():
        df = source.table(table_name)
        keyed_df = df.withColumn("row_key", F.col(df.columns[0]).cast("string"))
        violations[table_name] = find_overlong_values(
            keyed_df, "row_key", constraints.widths
        )
    return union_with_label("table_name", violations)


def faulty_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced codes missing or duplicated in the catalogue, to fix before a close."""
    source = Extracts(spark, data_dir)
    codes_by_lookup = {}
    for lookup, (extract, code_expr) in LOOKUP_CODE_REFERENCES.items():
        codes_by_lookup[lookup] = (
            source.table(extract).select(F.expr(code_expr).alias("codigo")).dropna()
        )
    join_keys = PRIMARY_KEYS["catalogo"]
    usage_counts = (
        union_with_label("tabla", codes_by_lookup)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("uses"))
    )
    match_counts = attach_aggregates(
        usage_counts, source.table("catalogo"), join_keys, matches=F.count("*")
    )
    return match_counts.filter(F.col("matches") != 1)


def _read_parent_keys(source: Extracts, parent: str, column: str) -> DataFrame:
    if parent == "zona":
        return source.codes(parent).select("codigo")
    return source.table(parent).select(column)
