"""Complete missing measures from the rows that are most alike in what is known."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfare.functions.distance import features_from_schema, mixed
from nearfare.operators import neighbors as NB
from nearfare.operators.profile_search import nearest_profiles
from nearfare.session import write_table


def impute_from_neighbors(rows: DataFrame, context: Sequence[str], measures: Sequence[str], k: int = 5) -> DataFrame:
    """``rows`` with null ``measures`` replaced by the mean of the nearest complete rows, and how many were in ``imputed``.

    Rows are compared by the columns of ``context``, which must not be null, and by the measures
    that the incomplete row has. Numbers and texts take part in the distance as their column
    types say. Complete rows with fewer than ``k`` strictly closer count, so ties all do; without
    complete rows a measure stays null.
    """
    missing = [F.when(F.col(m).isNull(), F.lit(m)) for m in measures]
    kept = write_table(rows.withColumns({"missing": F.array_compact(F.array(*missing)), "row": F.monotonically_increasing_id()}))
    complete = kept.where(F.size("missing") == 0)
    known = complete.count()
    # One search for each set of missing measures; a table of m measures has less than 2^m.
    patterns = kept.where(F.size("missing") > 0).groupBy("missing").count().collect()
    found = [_estimates(kept, complete, known, row["missing"], row["count"], context, measures, k) for row in patterns]
    if found and known:
        kept = kept.join(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found), "row", "left")
        filled = {m: F.coalesce(m, F.col(f"{m}_mean").cast(rows.schema[m].dataType)) for m in measures if any(m in row["missing"] for row in patterns)}
        kept = kept.withColumns(filled)
    return kept.select(*rows.columns, F.size("missing").alias("imputed"))


def _estimates(kept: DataFrame, complete: DataFrame, known: int, absent: list[str], count: int, context, measures, k: int) -> DataFrame:
    """The mean of each absent measure among the neighbours of each row that lacks just these."""
    compared = [*context, *(m for m in measures if m not in absent)]
    spec = features_from_schema(complete.select(*compared).schema)
    lacking = kept.where(F.size(F.array_except("missing", F.array(*map(F.lit, absent)))) == 0).where(F.size("missing") == len(absent))
    if known * count > NB.SCAN_PAIR_LIMIT:
        near = nearest_profiles(lacking, complete, spec, k, values=absent, id_col="row")
        means = [(F.sum(f"{m}_sum") / F.sum("weight")).alias(f"{m}_mean") for m in absent]
    else:
        sides = [side.withColumn("values", F.struct(*absent)) for side in (lacking, complete)]
        pairs = NB.pair_distances(*sides, lambda a, b: mixed(spec, a, b), list(spec.columns), id_col="row", label_col="values", train_rows=known, test_rows=count)
        near = NB.rank_neighbors(pairs, k)
        means = [F.avg(f"neighbor_label.{m}").alias(f"{m}_mean") for m in absent]
    return near.groupBy(F.col("query_id").alias("row")).agg(*means)
