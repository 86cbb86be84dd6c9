"""Streams whose every decision depends on the earlier rows of the same key, in any order of arrival.

Rows carry a sequence number that says where they belong. Each micro-batch is decided from the state
that earlier batches left for its keys. When a row arrives after later ones of its key have been
decided, that key goes back: its state before the late row is looked up among the stored decisions,
and everything after it is decided again. So the final decisions are those of one pass over all rows
in sequence, however files are ordered or cut into batches.

Every batch writes its decisions and the states it changed into folders of its own number, and reads
only those of earlier numbers: a batch that is tried again gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.streaming.runner import BATCH, StreamRun, read_batches, start_batches

# Every so many batches, the states of all keys are written together, so no batch reads more folders.
FULL_STATE_EVERY = 16
# Marks decisions on rows that an earlier batch may have decided before.
AGAIN = "decided_again"


@dataclass(frozen=True)
class InOrder:
    """A rule for deciding rows in sequence.

    ``decide`` takes rows and one opening state per key (columns ``key`` and ``state``) and returns the
    columns ``decisions`` (as DDL), among them ``sequence``, ``key`` and ``after``, the state that the row leaves.
    ``given`` maps the columns of the rows to those that keep them among the decisions.
    """

    key: str
    sequence: str
    state: str
    after: str
    given: dict[str, str]
    decisions: str
    decide: Callable[[DataFrame, DataFrame], DataFrame]


def _states(spark: SparkSession, run: StreamRun, batch_id: int, schema: str) -> DataFrame:
    """The last sequence number and state of every key decided before a batch."""
    first = max(batch_id - 1, 0) // FULL_STATE_EVERY * FULL_STATE_EVERY
    folders = [f"{run.sink}/states/{BATCH}={n}" for n in range(first, batch_id)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def start_in_order(rows: DataFrame, opening: DataFrame, rule: InOrder, run: StreamRun,
                   available_now: bool = True) -> StreamingQuery:
    """Decide arriving ``rows``; ``opening`` holds the state of each key before its first row."""
    key, seq, state = rule.key, rule.sequence, rule.state
    kinds = {field.name: field.dataType.simpleString() for field in [*rows.schema, *opening.schema]}
    state_schema = f"{key} {kinds[key]}, last {kinds[seq]}, left {kinds[state]}, decided_by bigint"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*rule.given).persist()
        newest = F.max_by(F.struct("last", "left", "decided_by"), F.col("decided_by")).alias("newest")
        known = _states(spark, run, batch_id, state_schema).groupBy(key).agg(newest).select(key, "newest.*")
        start = new.groupBy(key).agg(F.min(seq).alias("first")).join(known.hint("shuffle_hash"), key, "left").join(
            opening.select(key, F.col(state).alias("unseen")).hint("shuffle_hash"), key, "left").persist()
        late = start.where("first < last").select(key, "first")
        again = not late.isEmpty()
        to_decide, left = new, F.when(F.col("last").isNotNull(), F.col("left")).otherwise(F.col("unseen"))
        if again:
            before = read_in_order(spark, run, rule, batch_id).join(late, key)
            to_decide = new.unionByName(before.where(F.col(seq) > F.col("first")).select(
                *[F.col(stored).alias(name) for name, stored in rule.given.items()]))
            origin = before.where(F.col(seq) < F.col("first")).groupBy(key).agg(
                F.max_by(F.struct(rule.after), F.col(seq)).alias("origin"))
            start = start.join(origin, key, "left")
            left = F.when(~(F.coalesce(F.col("first") < F.col("last"), F.lit(False))), left).when(
                F.col("origin").isNotNull(), F.col(f"origin.{rule.after}")).otherwise(F.col("unseen"))
        folder = f"{run.sink}/decisions/{BATCH}={batch_id}"
        decided = rule.decide(to_decide, start.select(key, left.alias(state)))
        if batch_id:
            decided = decided.join(start.select(key, "last"), key, "left").withColumn(
                AGAIN, F.coalesce(F.col(seq) <= F.col("last"), F.lit(False))).drop("last")
        else:
            decided = decided.withColumn(AGAIN, F.lit(False))
        decided.write.mode("overwrite").parquet(folder)
        states = spark.read.schema(rule.decisions).parquet(folder).groupBy(key).agg(
            F.max(seq).alias("last"), F.max_by(rule.after, F.col(seq)).alias("left"), F.lit(batch_id).cast("bigint").alias("decided_by"))
        if batch_id % FULL_STATE_EVERY == 0:
            states = states.unionByName(known.join(states.select(key), key, "left_anti"))
        states.write.mode("overwrite").parquet(f"{run.sink}/states/{BATCH}={batch_id}")
        start.unpersist()
        new.unpersist()

    return start_batches(rows, run, write_batch, "append", available_now)


def read_in_order(spark: SparkSession, run: StreamRun, rule: InOrder, before: int | None = None) -> DataFrame:
    """The decisions that stand after all batches, or after those ``before`` a number.

    Only rows that were decided again are gathered, to find the last batch that did so; all others are
    read as they are stored.
    """
    stored = read_batches(spark, f"{run.sink}/decisions", f"{rule.decisions}, {AGAIN} boolean")
    if before is not None:
        stored = stored.where(F.col(BATCH) < before)
    columns = [field.split()[0] for field in rule.decisions.split(", ")]
    again = stored.where(F.col(AGAIN).isNull() | F.col(AGAIN))
    if again.isEmpty():
        return stored.select(*columns)
    latest = again.groupBy(rule.sequence).agg(F.max(BATCH).alias("latest"))
    return stored.join(latest, rule.sequence, "left").where(
        F.col("latest").isNull() | (F.col(BATCH) >= F.col("latest"))).select(*columns)
