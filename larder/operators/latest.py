"""Latest version per key, and line-level de-duplication.

"Latest row per key" is written as an aggregate of ``max(struct(order...,
payload...))`` instead of ``row_number() OVER (PARTITION BY key)``.  The
aggregate runs partially in every task before the shuffle, so a key that
holds a large share of all rows leaves each task as a single row; a window
would pull every row of that key into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.tables import LINE_KEY, VERSION_ORDER


def distinct_lines(df: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per dump line.

    Rows sharing the line key are copies of one line, so any of them will
    do; the partial aggregate removes copies inside each task before the
    shuffle, which keeps a heavily copied line from overloading one task.
    """
    return df.dropDuplicates(list(key))


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per non-NULL key: the ``carry`` columns of its greatest ``order`` row.

    ``extra`` adds other aggregates over all rows of the key (first day seen,
    counts and so on).
    """
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in carry]))
    aggs = [latest.alias("_latest")] + [e.alias(n) for n, e in (extra or {}).items()]
    not_null = F.col(key[0]).isNotNull()
    for k in key[1:]:
        not_null = not_null & F.col(k).isNotNull()
    out = df.where(not_null).groupBy(*key).agg(*aggs)
    carried = [F.col(f"_latest._v_{c}").alias(c) for c in carry]
    kept = [n for n in (extra or {})]
    ordered = [F.col(f"_latest.{c}").alias(f"latest_{c}") for c in order]
    return out.select(*key, *carried, *ordered, *kept)


def current_versions(dump: DataFrame, carry: Iterable[str], extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Each recipe's latest dumped version: greatest (dump_date, file_id, line_no) per url.

    Adds ``latest_dump_date``, ``latest_file_id`` and ``latest_line_no``.
    """
    return latest_per_key(dump, ["url"], list(VERSION_ORDER), list(carry), extra)
