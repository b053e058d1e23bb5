"""What each filter of a corpus removes, alone and after the others, in every order.

A row fails some set of filters, and all that matters of a part of the corpus
is how many rows fail each set. One aggregation counts them. A walk in Gray
code then visits every subset of the filters, turning one filter on or off at a
time: it keeps, for each failed set, how many of its filters are on, and the
number of rows that no active filter fails. What a filter removes after others
is the difference of two such states.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on whole texts, by name; a null text counts as empty.

    few_words: under 200 words. repetitive: under half of the words are
    distinct. capitals: over 2 % of the characters are A-Z. symbols: any of
    #$%&*|. Words are separated by white space and case counts.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    return {
        "few_words": F.size(words) < 200,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "capitals": 100 * capitals > 2 * F.length(whole),
        "symbols": whole.rlike("[#$%&*|]"),
    }


def later_copy(rows: DataFrame, key: str, digest: str, name: str = "copy") -> DataFrame:
    """Add whether a row's `digest` also belongs to a row with a smaller `key`.

    A row without a key has no smaller or larger one.
    """
    first = (rows.groupBy(digest).agg(F.min(key).alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    return (rows.join(first, digest, "left")
            .withColumn(name, F.coalesce(F.col(key) > F.col("_first"), F.lit(False))).drop("_first"))


def survivors(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For every set of active filters, the sum of `counts` over cells that fail none of them.

    `failed` holds the set of filters that each cell fails. Sets are bit masks.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active = np.zeros(len(failed), np.int64)
    running = counts.sum(axis=0)
    states[0], mask = running, 0
    for step in range(1, 1 << filters):
        toggled = step & -step  # consecutive Gray codes differ in this filter
        mask ^= toggled
        fails = (failed & toggled) > 0
        if mask & toggled:
            running = running - counts[fails & (active == 0)].sum(axis=0)
            active += fails
        else:
            active -= fails
            running = running + counts[fails & (active == 0)].sum(axis=0)
        states[mask] = running
    return states


def audit_filters(rows: DataFrame, part: str, failures: Mapping[str, Column],
                  tallies: Mapping[str, Column]) -> DataFrame:
    """Count what every filter removes at every step of every order, for each part.

    `failures` maps a filter's name to the condition that a row fails it;
    `tallies` names conditions whose removed rows are counted apart. Returns
    one row per part, filter_order (names joined in order) and step, zeros
    included: filter, kept (after the step), removed (by it), redundant (failing
    the filter, removed earlier), unique_fails (failing this filter only), a
    column `lost_<tally>` for each tally, and shapley (removed by the filter,
    summed over all orders).

    A null condition counts as false, and a null part is a part of its own.
    Repeated rows count as often as they occur. An empty table gives no rows.
    Columns of `rows` may have any name, since only the conditions are read.
    """
    names, counted = list(failures), ["n", *(f"n_{t}" for t in tallies)]
    mask = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << k) for k, c in enumerate(failures.values())), F.lit(0))
    cells = rows.groupBy(F.col(part).alias("part"), mask.alias("failed")).agg(
        F.count("*").alias("n"), *(F.count_if(c).alias(f"n_{t}") for t, c in tallies.items()))
    numbers = ["kept", "removed", "redundant", "unique_fails", *(f"lost_{t}" for t in tallies), "shapley"]
    schema = T.StructType([cells.schema["part"], T.StructField("filter_order", T.StringType()),
                           T.StructField("step", T.IntegerType()), T.StructField("filter", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in numbers)])

    def walk(cells: pd.DataFrame) -> pd.DataFrame:
        counts = cells[counted].to_numpy(np.int64)
        states = survivors(cells["failed"].to_numpy(), counts, len(names))
        every = len(states) - 1
        found, total = [], np.zeros(len(names), np.int64)
        for order in permutations(range(len(names))):
            on = 0
            for step, f in enumerate(order, 1):
                before, after = states[on], states[on | 1 << f]
                lost = before - after
                total[f] += lost[0]
                fails = states[0][0] - states[1 << f][0]
                alone = states[every ^ 1 << f][0] - states[every][0]
                found.append((cells["part"].iloc[0], "".join(names[k] for k in order), step, names[f], after[0],
                              lost[0], fails - lost[0], alone, *lost[1:]))
                on |= 1 << f
        result = pd.DataFrame(found, columns=schema.names[:-1])
        return result.assign(shapley=result["filter"].map(dict(zip(names, total, strict=True))))

    return cells.groupBy("part").applyInPandas(walk, schema)
