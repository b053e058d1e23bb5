"""Current version of each shipment line across successive uploads.

A line is (stripped order number, product, typed sale date). A later
landing replaces an earlier one: the winner has the latest landed_at, then
the highest load_id, then the highest row_idx. The rule is a maximum over a
struct, so it is associative and commutative: loads can be merged in any
order or in batches and give the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatrack.functions.text import ustrip
from slatrack.operators.prepare import kept

LINE_KEY = ("order_no", "product", "sold_on")
LINE_COLUMNS = ("order_no", "product", "sold_on", "load_id", "row_idx", "landed_at",
                "delivered_on", "status", "versions")
VERSION_COLUMNS = LINE_COLUMNS[:-1]  # of a landed row


def line_versions(raw: DataFrame) -> DataFrame:
    """Landed rows that carry a line key, with the key's order number stripped."""
    return (raw.where(kept(raw) & F.col("product").isNotNull() & F.col("sold_on").isNotNull())
            .withColumn("order_no", ustrip(F.col("order_no"))))


def _winner():
    return F.struct("landed_at", "load_id", "row_idx", "delivered_on", "status")


def current_lines(raw: DataFrame, copies: bool = True) -> DataFrame:
    """One row per line with the winning version and the number of versions.

    versions counts distinct (load_id, row_idx) pairs, so re-sent copies
    are one version. One aggregation keyed by line: partial maxima and the
    distinct pairs combine before the shuffle. Rows known to hold no `copies`
    are only counted, which takes one shuffle less.
    """
    versions = F.count_distinct("load_id", "row_idx") if copies else F.count(F.lit(1))
    agg = (line_versions(raw).groupBy(*LINE_KEY)
           .agg(F.max(_winner()).alias("w"), versions.alias("versions")))
    return agg.select(*LINE_KEY, "w.load_id", "w.row_idx", "w.landed_at", "w.delivered_on",
                      "w.status", "versions")


def merge_lines(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's current lines into the current-lines table.

    The batch must not repeat a (load_id, row_idx) pair already merged
    (a landing stream deduplicates pairs first); then versions add up and
    the winner is the larger of the two.
    """
    cur = current.select(*LINE_KEY, F.struct("landed_at", "load_id", "row_idx", "delivered_on",
                                             "status").alias("w_a"),
                         F.col("versions").alias("v_a"))
    new = batch.select(*LINE_KEY, F.struct("landed_at", "load_id", "row_idx", "delivered_on",
                                           "status").alias("w_b"),
                       F.col("versions").alias("v_b"))
    # Line keys are never null (rows without product or sale date carry no line).
    joined = cur.join(new, list(LINE_KEY), "full_outer")
    w = F.greatest(F.col("w_a"), F.col("w_b"))
    return (joined.select(*LINE_KEY, w.alias("w"),
                          (F.coalesce("v_a", F.lit(0)) + F.coalesce("v_b", F.lit(0))).alias("versions"))
            .select(*LINE_KEY, "w.load_id", "w.row_idx", "w.landed_at", "w.delivered_on", "w.status",
                    F.col("versions").cast("bigint").alias("versions")))


def current_rows(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The landed row that holds for each line today, with `columns` of it.

    The same winner as in `current_lines`, in the landed layout, so that it can
    be cleaned and measured like any landed row.
    """
    order = ("landed_at", "load_id", "row_idx")
    rest = [c for c in columns if c not in (*LINE_KEY, *order)]
    winner = F.max(F.struct(*order, *rest)).alias("w")
    return line_versions(raw).groupBy(*LINE_KEY).agg(winner).select(*LINE_KEY, "w.*")


def line_history(raw: DataFrame) -> DataFrame:
    """How each line's delivery date and status changed across uploads.

    Neighbouring versions with the same texts are one state; a state that comes
    back later is a new one. One row per state: state_no (from 1), delivered_on,
    status, valid_from (the landing of its first version), valid_to (of the
    next state, null for the last) and versions. All steps share one shuffle by
    line, whose rows may spill to disk while they are sorted.
    """
    values, place = F.struct("delivered_on", "status"), F.struct("load_id", "row_idx")
    line = Window.partitionBy(*LINE_KEY)
    order = line.orderBy("landed_at", "load_id", "row_idx", "delivered_on", "status")
    versions = (line_versions(raw).select(*LINE_KEY, "landed_at", "load_id", "row_idx", "delivered_on", "status")
                .withColumn("next", F.lead(place).over(order))
                .where(~F.col("next").eqNullSafe(place)))  # of re-sent copies the last stays
    changed = versions.withColumn("changed", (~F.lag(values).over(order).eqNullSafe(values)).cast("int"))
    states = (changed.withColumn("state_no", F.sum("changed").over(order).cast("int"))
              .groupBy(*LINE_KEY, "state_no")
              .agg(F.first("delivered_on").alias("delivered_on"), F.first("status").alias("status"),
                   F.min("landed_at").alias("valid_from"), F.count("*").alias("versions")))
    return states.select(*LINE_KEY, "state_no", "delivered_on", "status", "valid_from",
                         F.lead("valid_from").over(line.orderBy("state_no")).alias("valid_to"), "versions")


def lines_at(history: DataFrame, moment: Column) -> DataFrame:
    """The state of every line at a moment: what had landed by then, unless replaced by then."""
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(valid).select(*LINE_KEY, "delivered_on", "status")


def withdrawn_lines(raw: DataFrame, load_id: int) -> DataFrame:
    """What taking back one load does to each line that it has a version of.

    effect: 'removed' if no other load has the line, 'restored' if an earlier
    version holds again, else 'unchanged'; then the version that holds
    afterwards. Withdrawing a load that isn't there gives no rows.
    """
    ours = F.col("load_id") == load_id
    versions = line_versions(raw).groupBy(*LINE_KEY).agg(
        F.max(_winner()).alias("now"), F.max(F.when(~ours, _winner())).alias("then"), F.max(ours).alias("touched"))
    effect = (F.when(F.col("then").isNull(), "removed").when(F.col("now.load_id") == load_id, "restored")
              .otherwise("unchanged"))
    return versions.where("touched").select(*LINE_KEY, effect.alias("effect"), "then.load_id", "then.row_idx",
                                            "then.landed_at", "then.delivered_on", "then.status")
