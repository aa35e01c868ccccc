"""Load the four staged marina tables and enforce their constraints."""

from pyspark.sql import functions as F

from monthfold.functions.dates import parse_date
from monthfold.operators.constraints import LOADED, Constraints, check_constraints
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import scratch_scope
from monthfold.sources.store import Store

# Constraints per table, in dependency order: parents come before the tables that reference them.
TABLE_CONSTRAINTS = {
    "socio": Constraints(
        key=["rut_socio"],
        widths={
            "rut_socio": 12,
            "nombre_socio": 50,
            "apellido_socio": 50,
            "direccion_socio": 50,
            "telefono_socio": 10,
        },
    ),
    "embarcacion": Constraints(
        key=["matricula"],
        widths={
            "matricula": 7,
            "nombre_embarcacion": 50,
            "tipo_embarcacion": 50,
            "rut_socio": 12,
        },
        parents={"rut_socio": "socio"},
    ),
    "amarre": Constraints(
        key=["numero_amarre"],
        widths={"mantenimiento": 2, "letra_zona": 2, "rut_socio": 12, "matricula": 7},
        days=["fecha_asignacion", "fecha_compra"],
        parents={
            "letra_zona": "zona",
            "rut_socio": "socio",
            "matricula": "embarcacion",
        },
    ),
    "consumo": Constraints(
        key=["numero_amarre", "rut_socio", "periodo"],
        required=["consumo_agua", "consumo_luz"],
        widths={"rut_socio": 12, "periodo": 7},
        parents={"numero_amarre": "amarre", "rut_socio": "socio"},
        arrival="id_lectura",
    ),
}


def quarantine(table: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return f"{table}_rejected"


def load(source: Extracts, store: Store) -> None:
    """Overwrite the four typed tables and their quarantine tables in a single release.

    Rejected rows retain their `outcome` and their raw date strings in `<column>_text`. They are
    excluded from the parent keys, so rejection cascades to the rows that reference them.
    """
    parent_keys = {"zona": source.codes("zona").select("codigo").distinct()}
    with scratch_scope(), store.release() as release:
        for name, constraints in TABLE_CONSTRAINTS.items():
            raw_df = source.table(name)
            typed_df = (
                check_constraints(raw_df, constraints, parent_keys)
                .withColumns(
                    {f"{column}_text": F.col(column) for column in constraints.days}
                )
                .withColumns(
                    {column: parse_date(F.col(column)) for column in constraints.days}
                )
            )
            load_status = F.when(F.col("outcome") == LOADED, "loaded").otherwise(
                "rejected"
            )
            staged = release.stage(name, typed_df, by=load_status)
            release.replace(name, staged.only(["loaded"]).select(raw_df.columns))
            release.replace(quarantine(name), staged.only(["rejected"]))
            parent_keys[name] = release.read(name).select(*constraints.key)
