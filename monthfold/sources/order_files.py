"""Loading orders from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.periods import MONTH_COLUMN, month_of
from monthfold.functions.text import empty_to_null
from monthfold.operators.skew import repartition_for_write
from monthfold.sources.order_book import ORDERS, mark_changed
from monthfold.sources.schemas import SCHEMAS
from monthfold.sources.store import Store

QUARANTINE = "quarantine"

# CSV dialect: a header row, RFC 4180 quoting, day-month-year dates and significant whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to NUL, which would then be stripped from quoted notes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "d-M-yyyy",
    "timestampNTZFormat": "d-M-yyyy HH:mm:ss[.SSSSSS]",
}


def read_order_files(
    spark: SparkSession, path: str, **csv_options: object
) -> DataFrame:
    """Read all order records, adding a rejection `reason` that is null for valid records.

    A record that does not match the schema keeps its `raw_text`. Notes may contain line breaks, so
    files are not splittable and a large delivery should arrive as many files. In a file with CRLF
    line endings, a CRLF inside a note is read as LF.
    """
    records = (
        spark.read.schema(f"{SCHEMAS['orden']}, raw_text string")
        .options(
            multiLine=True, enforceSchema=False, columnNameOfCorruptRecord="raw_text"
        )
        .options(**{**CSV_DIALECT, **csv_options})
        .csv(path)
    )
    reason = (
        F.when(F.isnotnull("raw_text"), "UNREADABLE")
        .when(F.isnull("id_orden"), "NO_ID")
        .when(F.isnull("fec_orden"), "NO_DATE")
        .when(F.isnull("id_empleado"), "NO_SELLER")
    )
    return records.withColumns(
        {"glosa": empty_to_null(F.col("glosa")), "reason": reason}
    )


def load_orders(store: Store, records: DataFrame) -> None:
    """Overwrite an order book's `orders` and `quarantine` tables, dropping duplicate records."""
    with_month = records.distinct().withColumn(
        MONTH_COLUMN, month_of(F.col("fec_orden"))
    )
    partition_key = F.when(
        F.isnull("reason"), F.col(MONTH_COLUMN).cast("string")
    ).otherwise(QUARANTINE)
    order_columns = with_month.drop("raw_text", "reason").columns
    with store.release() as release:
        staged = release.stage(
            ORDERS, repartition_for_write(with_month, MONTH_COLUMN), by=partition_key
        )
        valid_orders = staged.without([QUARANTINE]).select(order_columns)
        for orders in filter(None, (release.table(ORDERS), valid_orders)):
            mark_changed(release, orders)
        release.replace(ORDERS, valid_orders)
        release.replace(QUARANTINE, staged.only([QUARANTINE]))
