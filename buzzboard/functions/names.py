"""Name-list expressions.

``all_names`` holds entries ``name,offset`` separated by ``;``. A *piece* is one entry as
written (empty pieces kept, trailing ones too). A *topic* is the text before a piece's
first comma, or the whole piece when it has none. Topics are compared exactly: no
trimming, case folding or Unicode normalisation, so variants stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_pieces(all_names: str | Column) -> Column:
    """Array of pieces; NULL or '' gives NULL, which explodes to no rows."""
    return F.split(F.nullif(_col(all_names), F.lit("")), ";", -1)


def topic_of(piece: str | Column) -> Column:
    """Text before the first comma of a piece (the whole piece if it has none)."""
    return F.substring_index(_col(piece), ",", 1)


def piece_topics(all_names: str | Column) -> Column:
    """Topic of every piece in written order, repeats and empty topics kept."""
    return F.transform(name_pieces(all_names), lambda p: topic_of(p))


def record_topic_set(all_names: str | Column) -> Column:
    """Distinct non-empty topics of one record, in order of first appearance.

    De-duplicating inside the record, before any shuffle, is what makes counting by
    record cheap: a record that repeats a name a thousand times ships it once.
    """
    return F.array_distinct(F.array_remove(piece_topics(all_names), ""))


def entry(topic: str | Column, count: str | Column) -> Column:
    """One leaderboard entry, ``struct<topic:string, count:bigint>``."""
    return F.struct(_col(topic).alias("topic"), _col(count).cast("bigint").alias("count"))


def sort_entries(entries: str | Column) -> Column:
    """Order entries by count descending, then topic ascending (code points).

    Sorting a struct of (negated count, topic) uses the natural struct order, which runs
    as compiled comparisons instead of an interpreted comparator lambda.
    """
    keyed = F.transform(
        _col(entries),
        lambda e: F.struct((-e["count"]).alias("k"), e["topic"].alias("topic")),
    )
    return F.transform(
        F.array_sort(keyed),
        lambda e: F.struct(e["topic"].alias("topic"), (-e["k"]).alias("count")),
    )
