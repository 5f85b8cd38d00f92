"""Applying the write log (POST, PUT, PATCH, DELETE) to the result collection, set-based.

Applying changes one by one in ``change_id`` order gives the same final state
as this rule, computed for every id at once:

* A row exists at the end if its latest POST/PUT/DELETE is a POST or PUT, or,
  when it has none, if it was stored before.
* Each field takes its value from the latest change that decides it: a POST
  or PUT (which supplies the field or nulls it) or a PATCH whose
  ``set_fields`` names it. With no such change the stored value stays.

The log is reduced to one row per id by a single aggregation of ``max_by``
terms, whose partial step runs before the shuffle, so an id changed millions of
times costs one row per task. The collection is left-joined to the reduced log, so a
small log can be broadcast and the collection stays where it is; ids that the log
adds are found by an anti join against the stored ids alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.schemas import RESULT_COLUMNS, RESULT_FIELDS

RESETS = ("POST", "PUT", "DELETE")
OPS = ("POST", "PUT", "PATCH", "DELETE")


def _supplied(field: str):
    return F.coalesce(F.array_contains(F.col("set_fields"), F.lit(field)), F.lit(False))


def reduce_changes(changes: DataFrame, ops: Iterable[str] = OPS) -> DataFrame:
    """One row per changed id: ``_reset_op`` and, per field, whether and how the log decides it."""
    log = changes.where(F.col("op").isin(*ops))
    is_reset = F.col("op").isin(*RESETS)
    aggs = [F.max_by(F.col("op"), F.when(is_reset, F.col("change_id"))).alias("_reset_op")]
    for f in RESULT_FIELDS:
        decides = is_reset | ((F.col("op") == "PATCH") & _supplied(f))
        value = F.struct(F.when(F.col("op") == "PATCH", F.col(f)).when(_supplied(f), F.col(f)).alias("v"))
        aggs.append(F.max_by(value, F.when(decides, F.col("change_id"))).alias("_set_" + f))
    return log.groupBy("id").agg(*aggs)


def merge_changes(results: DataFrame, changes: DataFrame, ops: Iterable[str] = OPS) -> DataFrame:
    """The collection after applying the ``ops`` changes of the log in ``change_id`` order."""
    reduced = reduce_changes(changes, ops)
    made = F.col("_reset_op").isin("POST", "PUT")
    joined = results.select(*RESULT_COLUMNS).join(reduced, "id", "left").where(F.coalesce(made, F.lit(True)))
    fields = [
        F.when(F.col("_set_" + f).isNotNull(), F.col("_set_" + f)["v"]).otherwise(F.col(f)).alias(f)
        for f in RESULT_FIELDS
    ]
    added = reduced.where(made).join(results.select("id"), "id", "left_anti")
    return joined.select("id", *fields).unionByName(
        added.select("id", *[F.col("_set_" + f)["v"].alias(f) for f in RESULT_FIELDS])
    )


def insert_results(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies the log's POSTs: each adds its row, replacing a row with the same id."""
    return merge_changes(results, changes, ("POST",))


def upsert_results(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies the log's PUTs: the latest PUT of an id replaces or inserts the whole row."""
    return merge_changes(results, changes, ("PUT",))


def patch_results(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies the log's PATCHes to existing rows, field by field; unknown ids are ignored."""
    return merge_changes(results, changes, ("PATCH",))


def delete_results(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Removes every row that a DELETE of the log names (an anti join)."""
    gone = changes.where(F.col("op") == "DELETE").select("id")
    return results.select(*RESULT_COLUMNS).join(gone, "id", "left_anti")


def apply_result_changes(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies the whole log: creates, replacements, partial updates and deletes."""
    return merge_changes(results, changes, OPS)


def result_versions(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state that each row has had, with the change that made it and the one that ended it.

    A state is the stored row, and the row after each POST or PUT and after each PATCH that
    found one. ``version`` counts an id's states in ``change_id`` order, on after a
    DELETE; ``ended_by`` is null while a state stands. Rows that no change names keep their
    place and aren't shuffled with the log.
    """
    stored = results.select(*RESULT_COLUMNS)
    named = changes.select("id").distinct()
    untouched = stored.join(named, "id", "left_anti").select(
        "id", F.lit(1).alias("version"), *_no_change("change_id", "changed_at", "ended_by"), *RESULT_FIELDS
    )
    first = stored.join(named, "id", "left_semi").withColumns({"op": F.lit("STORED"), "set_fields": F.array(*map(F.lit, RESULT_FIELDS))})
    events = first.unionByName(
        changes.withColumnRenamed("requested_at", "changed_at").select("change_id", "changed_at", "op", "set_fields", *RESULT_COLUMNS),
        allowMissingColumns=True,
    )
    in_order = Window.partitionBy("id").orderBy(F.col("change_id").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    is_patch = F.col("op") == "PATCH"
    exists = F.last(F.when(~is_patch, F.col("op") != "DELETE"), ignorenulls=True).over(so_far)

    def value(field: str):
        decided = F.when(~is_patch | _supplied(field), F.struct(F.when(_supplied(field), F.col(field)).alias("v")))
        return F.last(decided, ignorenulls=True).over(so_far)["v"].alias(field)

    walked = events.select(
        "id", "change_id", "changed_at", F.lead("change_id").over(in_order).alias("ended_by"),
        F.coalesce(exists, F.lit(False)).alias("_exists"), *map(value, RESULT_FIELDS),
    )
    version = F.count_if("_exists").over(so_far).cast("int").alias("version")
    states = walked.select("id", version, "change_id", "changed_at", "ended_by", "_exists", *RESULT_FIELDS).where("_exists")
    return states.drop("_exists").unionByName(untouched)


def _no_change(*names: str) -> list:
    types = {"changed_at": "timestamp"}
    return [F.lit(None).cast(types.get(n, "long")).alias(n) for n in names]
