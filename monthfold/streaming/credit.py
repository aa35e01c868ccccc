"""Credit cap enforcement on a stream of complete statements."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthfold.plans.credit.accounts import apply_requests, initialize_accounts
from monthfold.plans.credit.cap import iter_statement_batches
from monthfold.sources.store import Release, Store
from monthfold.streaming.runner import publish_batches

_LAST_STATEMENT_MARKER = "last statement"


def start_credit_cap_stream(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update `customers` after every statement, counting how often each customer was capped.

    A cap depends on the whole statement, so statements must arrive complete and in order, for
    example as folders that are moved into place once fully written. A backlog is applied one
    statement at a time. A statement that is late or split across micro-batches fails the query.
    A statement reads only its customers' buckets and the bucket minimums, and writes only its rows.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        for statement_id in chain.from_iterable(iter_statement_batches(batch_df)):
            if statement_id <= release.marks.get(
                _LAST_STATEMENT_MARKER, statement_id - 1
            ):
                raise ValueError(
                    f"rows of statement {statement_id} arrived after it was due"
                )
            apply_requests(
                release,
                batch_df.filter(F.col("sentencia") == statement_id),
                enforce=statement_id > 0,
            )
            release.marks[_LAST_STATEMENT_MARKER] = statement_id

    initialize_accounts(store)
    return publish_batches(requests, store, "credit-cap", write_batch, every=every)
