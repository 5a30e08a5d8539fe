"""Matching titles typed by hand to the item catalog despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def plain_title(name: str | Column) -> Column:
    """A title without outer spaces, in lower case."""
    return F.lower(F.trim(name))


def _part(length: str, k: int, parts: int) -> tuple[str, str]:
    """Start and length of the ``k``-th of ``parts`` nearly equal parts of a text."""
    start = f"({length} * {k} div {parts})"
    return start, f"({length} * {k + 1} div {parts} - {start})"


def match_titles(typed: DataFrame, catalog: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(typed columns, matched_item_id, distance): the nearest catalog title within ``max_distance`` edits.

    ``typed`` has a unique ``typed_id`` and a ``title``; ``catalog`` has ``item_id`` and ``title``. Cut a catalog title into one part more
    than there are errors: at least one part is left whole, and moved by no more letters than there are
    errors. So titles meet by an equal join on such parts, and only those that share one are compared.
    Of equally near titles the smallest ``item_id`` wins. Titles without a match have no row.

    The parts are many times the catalog, which its stored size does not show, so they are sorted
    and merged across tasks and never gathered in one place.
    """
    parts = max_distance + 1
    titles = catalog.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("item_id").alias("item_id"))
    pieces = ", ".join(
        "named_struct('part', {0}, 'piece', substr(title, {1} + 1, {2}))".format(k, *_part("length(title)", k, parts)) for k in range(parts)
    )
    known = titles.withColumn("size", F.length("title")).selectExpr("item_id", "title as known", "size", f"inline(array({pieces}))")

    # A typed title may lack letters or have some more; each length it may have had has parts of its own.
    # Letters missing or added before a part (d) and behind it are errors too, and count together.
    moved = f"sequence({-max_distance}, {max_distance})"
    sizes = typed.where(F.col("title").isNotNull()).withColumn("size", F.expr(f"explode(transform({moved}, d -> length(title) + d))")).where("size >= 0")
    looked_up = ", ".join(
        "transform(filter({3}, d -> abs(d) + abs(length(title) - size - d) <= {4} and {1} + d >= 0 and {1} + d + {2} <= length(title)), "
        "d -> named_struct('part', {0}, 'piece', substr(title, {1} + d + 1, {2})))".format(k, *_part("size", k, parts), moved, max_distance)
        for k in range(parts)
    )
    wanted = sizes.selectExpr("typed_id", "title", "size", f"inline(array_distinct(concat({looked_up})))")
    near = F.levenshtein("title", "known", max_distance)
    return (
        wanted.join(known.hint("merge"), ["size", "part", "piece"])
        .withColumn("distance", near)
        .where("distance >= 0")
        .groupBy("typed_id")
        .agg(F.min(F.struct("distance", "item_id")).alias("best"))
        .select("typed_id", F.col("best.item_id").alias("matched_item_id"), F.col("best.distance").alias("distance"))
    )
