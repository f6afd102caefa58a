"""How the filters of a corpus work together.

Filters overlap, so what one removes depends on those before it.  Each filter
keeps a table of the rows that fail it.  A left-semi join with that table finds
what the filter would remove, a left-anti join what it leaves; after one such
pair of joins per filter, every row lies in the class of those filters that it
fails.  The survivors of any filters are then the classes that fail none of them,
which gives the counts for every order without reading the rows again.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import cut_lineage, new_run_folder

#: A word is a run of anything but these characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Filters that look at one text: too short, repetitive, shouting, with symbols.
#: ``text`` is the text, ``words`` its words.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 5 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
#: The filter that removes later copies of a text.
COPIES = "E"


def failing_rows(docs: DataFrame, folder: str, filters: dict[str, str] | None = None,
                 key: str = "doc_id", text: str = "text", source: str = "source") -> dict[str, DataFrame]:
    """Writes the rows of ``docs`` and, for every filter, those that fail it.

    Returns the tables by filter name, each with the column ``row``, and under ""
    all rows as ``row, doc_id, part``. Rows are numbered, so repeated or missing
    ids do no harm. ``filters`` are SQL conditions on ``text`` and ``words``.
    """
    spark = docs.sparkSession
    filters = TEXT_FILTERS if filters is None else filters
    texts = (docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(source), F.lit("")).alias("part"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
             .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))
    texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "part",
                 F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)).alias("digest"),
                 *[F.expr(condition).alias(f"fails {name}") for name, condition in filters.items()]
                 ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    tables = {name: rows.where(F.col(f"fails {name}")).select("row") for name in filters}
    # Matching on the id as well spreads a text with very many copies.
    first = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("_first"))
    tables[COPIES] = rows.join(first, (F.col("digest") == F.col("_digest"))
                               & F.col("doc_id").eqNullSafe(F.col("_first")), "left_anti").select("row")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/failing/{name}")
        tables[name] = spark.read.parquet(f"{folder}/failing/{name}")
    return {**tables, "": rows.select("row", "doc_id", "part")}


def failure_classes(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failed``: bit i is set where the row fails the i-th filter."""
    rows = rows.withColumn("failed", F.lit(0))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for i, table in enumerate(failing.values()):
        removed = rows.join(table, "row", "left_semi").withColumn("failed", F.col("failed") + (1 << i))
        # A union has the partitions of both sides, which would double them each time.
        rows = cut_lineage(removed.unionByName(rows.join(table, "row", "left_anti")).coalesce(parts))
    return rows


#: What is counted at a step, as the classes it concerns and what is added up there.
#: ``own`` is the bit of the step's filter, ``before`` has those of earlier ones.
_COUNTS = {
    "kept": ("c.failed & (own | before) = 0", "n"),
    "removed": ("c.failed & own <> 0 AND c.failed & before = 0", "n"),
    "redundant": ("c.failed & own <> 0 AND c.failed & before <> 0", "n"),
    "unique_fails": ("c.failed = own", "n"),
    "good_lost": ("c.failed & own <> 0 AND c.failed & before = 0", "good"),
    "toxic_lost": ("c.failed & own <> 0 AND c.failed & before = 0", "toxic"),
}


def every_order(classes: DataFrame, names: list[str]) -> DataFrame:
    """Counts for every step of every order of the filters ``names``.

    ``classes`` has ``part, failed, n, good, toxic``, one row for each set of failed
    filters in a part. Returns ``part, filter_order, step``, the counts, and
    ``shapley``: what the step's filter removes, summed over all orders.
    """
    steps = [("".join(names[i] for i in order), at + 1, 1 << own, sum(1 << i for i in order[:at]))
             for order in permutations(range(len(names))) for at, own in enumerate(order)]
    fields = ("filter_order", "step", "own", "before")
    every = F.from_json(F.lit(json.dumps([dict(zip(fields, s, strict=True)) for s in steps])),
                        "array<struct<filter_order:string,step:int,own:int,before:int>>")

    def total(where: str, what: str) -> str:
        return f"aggregate(filter(classes, c -> {where}), 0L, (sum, c) -> sum + c.{what})"

    filters = Window.partitionBy("part", "own")
    return (classes.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("classes"))
            .select("part", "classes", F.inline(every))
            .select("part", "filter_order", "step", "own",
                    *[F.expr(total(*count)).alias(name) for name, count in _COUNTS.items()])
            .withColumn("shapley", F.sum("removed").over(filters)).drop("own"))


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          source: str = "source") -> DataFrame:
    """What every filter removes in every order, for each source of ``docs``.

    ``labels`` says by ``doc_id`` which documents are good (``quality`` 1) or
    ``toxic`` (1); several rows for one id count as one. A NULL text or source counts
    as empty. Of equal texts, those with the smallest id pass the copy filter; one
    without an id is a copy of any that has one. Without documents there are no rows.
    """
    tables = failing_rows(docs, new_run_folder(docs.sparkSession, "filters"), key=key, text=text, source=source)
    rows = tables.pop("")
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    classes = (failure_classes(rows, tables)
               .join(known, F.col("doc_id") == F.col("_labelled"), "left")
               .groupBy("part", "failed")
               .agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("good"), F.count("toxic").alias("toxic")))
    return every_order(classes, list(tables))
