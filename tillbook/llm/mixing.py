"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.3 times its words gives every document once and
chooses documents for a second copy.  Each document starts with a fractional
share of such a copy.  Two documents meet, and words move from one share to
the other, in a random direction that keeps both expectations, until one
share is nothing or a whole copy.  The other meets the next document.  Small
groups do this independently; what is left of each meets again in the next
round, so a source of any size ends in a few rounds, and its total never moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.ids import own_ids
from tillbook.session import cut_lineage

#: A word is a run of anything but these characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most a source repeats.
SHARE, MOST = 1.5, 2.0
#: Documents that settle their shares in one group.
GROUP = 512


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words that each source should give: ``source, source_size, documents, target``.

    Sources share ``share`` times all words by weight. One that would give
    over ``most`` times its words stops there, and the others share the rest
    by weight. Taking sources in the order in which they reach their limit
    settles this in one pass over one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    every = Window.partitionBy()
    before = (Window.orderBy("_reach", F.asc_nulls_last("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    limit = F.col("source_size") * F.lit(float(most))
    level = ((F.sum("source_size").over(every) * share
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0))))
    return (sources
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                (place % len(weights) + 1).cast("int")))
            .withColumn("_reach", limit / F.col("_weight"))
            .withColumn("_level", level)
            # The first source that stays below its limit has the common level.
            .withColumn("_level", F.max(F.when(F.col("_reach") > F.col("_level"), F.col("_level")))
                        .over(every))
            .withColumn("target", F.least(limit, F.coalesce(F.col("_level") * F.col("_weight"), limit)))
            .select("source", "source_size", "documents", "target"))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """One meeting: the open share in ``state`` against the next document."""
    a, b = state["open"]["share"], other["share"]
    room_a, room_b = state["open"]["size"] - a, other["size"] - b
    to_a, to_b = F.least(room_a, b), F.least(a, room_b)
    chance = F.pmod(F.xxhash64(state["open"]["doc_id"], other["doc_id"], F.lit(seed)),
                    F.lit(1 << 30)) / F.lit(float(1 << 30))
    gains = chance * (to_a + to_b) < to_b
    new_a = (F.when(gains, F.when(room_a <= b, state["open"]["size"].cast("double")).otherwise(a + b))
             .otherwise(F.when(a <= room_b, F.lit(0.0)).otherwise(a - room_b)))
    new_b = (F.when(gains, F.when(room_a <= b, b - room_a).otherwise(F.lit(0.0)))
             .otherwise(F.when(a <= room_b, b + a).otherwise(other["size"].cast("double"))))

    def unit(x: Column, share: Column) -> Column:
        return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), share.alias("share"))

    one, two = unit(state["open"], new_a), unit(other, new_b)
    settled = (new_a == 0) | (new_a == state["open"]["size"])
    return F.struct(F.when(settled, two).otherwise(one).alias("open"),
                    F.concat(state["done"], F.array(F.when(settled, one).otherwise(two))).alias("done"))


def mix(sized: DataFrame, seed: int = 11, group: int = GROUP) -> DataFrame:
    """How many words the mix takes of each document.

    ``sized`` has ``doc_id`` (unique), ``source`` and ``size`` in words.
    Returns ``doc_id, source, size, source_size, target, taken``. ``taken`` is
    a whole number of copies for all documents but one of each source: that
    one, left at the end, gives just the words its source still lacks.
    The choice depends on ``seed`` and the rows alone. NULL is a source of its
    own; empty documents and sources give nothing.
    """
    sized = cut_lineage(sized.select("doc_id", "source", "size"))
    targets = cut_lineage(source_targets(sized))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    given = ["source", "source_size", "documents", "target"]
    units = (sized.withColumnRenamed("source", "_source")
             .join(targets, F.col("_source").eqNullSafe(F.col("source")))
             .select(*given, F.struct("doc_id", "size",
                                      ((copies - F.floor(copies)) * F.col("size")).alias("share"))
                     .alias("unit")))
    largest = targets.agg(F.max("documents").alias("n")).first()["n"] or 0
    settled, held, level = [], 1, 0
    while level == 0 or held < largest:
        held, level = held * group, level + 1
        slots = F.ceil(F.col("documents") / F.lit(held))
        order = F.xxhash64(F.col("unit.doc_id"), F.lit(seed + level))
        groups = (units.groupBy(*given, F.pmod(order, slots).alias("slot"))
                  .agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "unit"))).alias("units")))
        first = F.struct(F.col("units")[0]["unit"].alias("open"),
                         F.filter(F.transform("units", lambda u: u["unit"]), lambda u: F.lit(False))
                         .alias("done"))
        rest = F.slice("units", F.lit(2), F.size("units"))
        met = cut_lineage(groups.select(*given, F.aggregate(
            rest, first, lambda state, x: _meet(state, x["unit"], seed + level)).alias("met")))
        settled.append(met.select(*given, F.explode("met.done").alias("unit")))
        units = met.select(*given, F.col("met.open").alias("unit"))
    for part in settled:
        units = units.unionByName(part)
    return units.select(
        "unit.doc_id", "source", "unit.size", "source_size", "target",
        (F.floor(copies) * F.col("unit.size") + F.round("unit.share")).cast("long").alias("taken"))


def document_sizes(docs: DataFrame, key: str = "doc_id", source: str = "source",
                   text: str = "text") -> DataFrame:
    """``doc_id, source, size``: the number of words; 0 for a NULL text."""
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(source).alias("source"),
                       words.alias("size"))


def mix_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Words that the mix takes of every document; see ``mix``."""
    return mix(document_sizes(docs), seed)


def repeat_documents(docs: DataFrame, taken: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as the mix takes them: a row for every copy, with all columns.

    Where ``taken`` is no whole number of copies, one copy ends after the words
    that remain. A document without words has nothing to give and goes. Ids must
    be filled and unique; ``mixed`` sees to that.
    """
    counts = taken.where(F.col("taken") > 0).select(
        F.col("doc_id").alias("_key"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1, F.col("size"))).alias("_from"),
        F.col("taken").alias("_taken"), F.col("size").alias("_size"))
    rest = (counts["_taken"] - counts["_from"]).cast("int")
    start = F.array_join(F.slice(F.regexp_extract_all(
        docs[text], F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), rest), "")
    joined = docs.join(counts.hint("shuffle_hash"), docs[key] == counts["_key"])
    return joined.select(*[F.when(rest < counts["_size"], start).otherwise(docs[c]).alias(c)
                           if c == text else docs[c] for c in docs.columns])


def mixed(docs: DataFrame, seed: int = 11, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, ids repeated or missing or not."""
    columns = docs.columns
    docs, key = own_ids(docs, key)
    return repeat_documents(docs, mix(document_sizes(docs, key), seed), key).select(columns)
