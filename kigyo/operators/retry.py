"""Per-record handlers with bounded, capped exponential backoff and dead letters.

A user handler runs on every row inside Arrow-batched ``mapInPandas`` tasks.
Retries are done in rounds per batch: every pending row is attempted, then the
task sleeps once for that round's delay before retrying the rows that failed
with a transient error.  So a batch waits at most the sum of the round delays,
not that sum per failing row.  Errors that are not ``transient`` are not retried and
go straight to the dead letters.  Handlers must be idempotent, because Spark
may run a task more than once.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

STATUS_OK = "ok"
STATUS_DEAD = "dead"
#: Only while rounds are left.
STATUS_AGAIN = "again"


#: Seconds to wait before each further round: a record is tried once more often than there are waits.
WAITS = (1.0, 2.0, 4.0, 8.0)


def doubling_waits(rounds: int, first: float, longest: float) -> tuple[float, ...]:
    """Waits for so many rounds that start at ``first`` and double up to ``longest``."""
    return tuple(min(first * 2**i, longest) for i in range(rounds))


def _sleep(seconds: float) -> None:
    """Sleep between half and all of the time, so that tasks which failed together do not come back together."""
    time.sleep(seconds * random.uniform(0.5, 1.0))


def run_with_retry(
    records: list[dict],
    handler: Callable[[dict], object],
    waits: Sequence[float] = WAITS,
    transient: tuple[type[Exception], ...] = (Exception,),
    sleep: Callable[[float], None] = _sleep,
) -> list[tuple[str, int, str | None, str | None]]:
    """(status, attempts, error, result) for each record, in input order."""
    outcomes: dict[int, tuple[str, int, str | None, str | None]] = {}
    for attempt, wait in enumerate([0.0, *waits], 1):
        pending = [i for i in range(len(records)) if i not in outcomes or outcomes[i][0] == STATUS_AGAIN]
        if not pending:
            break
        if wait:
            sleep(wait)
        for i in pending:
            try:
                result = handler(records[i])
                text = None if result is None else json.dumps(result, ensure_ascii=False, default=str)
                outcomes[i] = STATUS_OK, attempt, None, text
            except Exception as error:
                again = isinstance(error, transient) and attempt <= len(waits)
                outcomes[i] = STATUS_AGAIN if again else STATUS_DEAD, attempt, str(error), None
    return [outcomes[i] for i in range(len(records))]


def outcome_schema(df: DataFrame, key_cols: Sequence[str]) -> StructType:
    fields = [df.schema[c] for c in key_cols]
    return StructType(
        fields
        + [
            StructField("payload", StringType()),
            StructField("status", StringType()),
            StructField("attempts", IntegerType()),
            StructField("error", StringType()),
            StructField("result", StringType()),
        ]
    )


def apply_with_retry(
    df: DataFrame,
    handler: Callable[[dict], object],
    key_cols: Sequence[str],
    waits: Sequence[float] = WAITS,
    transient: tuple[type[Exception], ...] = (Exception,),
) -> DataFrame:
    """One outcome row per input row: keys, JSON payload, status, attempts, error, result.

    The handler receives each row as a dict.  Store the outcomes (write them)
    before splitting successes from dead letters, so the handler is not run
    again by a second action.
    """
    key_cols = list(key_cols)
    schema = outcome_schema(df, key_cols)
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    src = df.select(*key_cols, payload.alias("payload"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            records = [json.loads(p) for p in b["payload"]]
            outcomes = run_with_retry(records, handler, waits, transient)
            out = b[key_cols + ["payload"]].copy()
            out["status"] = [o[0] for o in outcomes]
            out["attempts"] = pd.array([o[1] for o in outcomes], dtype="Int32")
            out["error"] = [o[2] for o in outcomes]
            out["result"] = [o[3] for o in outcomes]
            yield out

    return src.mapInPandas(run, schema)


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """Exhausted or permanently failing records as (payload, error, attempts)."""
    return outcomes.filter(F.col("status") == F.lit(STATUS_DEAD)).select("payload", "error", "attempts")


def replay_dead_letters(
    letters: DataFrame,
    handler: Callable[[dict], object],
    waits: Sequence[float] = WAITS,
    transient: tuple[type[Exception], ...] = (Exception,),
) -> DataFrame:
    """Retry stored dead letters; returns those that still fail, as dead letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch.column("payload").to_pylist()
            outcomes = run_with_retry([json.loads(payload) for payload in payloads], handler, waits, transient)
            still = [(payload, error, tries) for payload, (status, tries, error, _) in zip(payloads, outcomes) if status == STATUS_DEAD]
            columns = zip(*still) if still else ((),) * 3
            kinds = (pa.string(), pa.string(), pa.int32())
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["payload", "error", "attempts"])

    return letters.select("payload").mapInArrow(run, "payload string, error string, attempts int")
