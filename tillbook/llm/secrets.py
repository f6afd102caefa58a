"""Scanning every historical version of a corpus for secrets, once.

Content is addressed by its SHA-256 digest.  A ledger in the shared folder
records which rules have scanned which blob, so a run reads only blobs that
are new, or that a new rule version has not seen, however many paths and
versions hold them.  Findings join back to every path by the digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.ids import own_ids


@dataclass(frozen=True)
class Rule:
    """What a secret looks like. ``pattern`` is a Java regular expression
    without empty matches; a match counts if its group ``group`` has at least
    ``least`` characters, and is passed over otherwise."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings.
RULES = (
    Rule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", group=1, least=8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", 1, r"[0-9a-f]{32,}", least=32),
)

_SPANS = "array<struct<start:long,end:long>>"
LEDGER = f"blob binary, found map<string,{_SPANS}>"


def blob_of(content: Column) -> Column:
    """The address of a text: its SHA-256 digest; NULL counts as empty."""
    return F.unhex(F.sha2(F.encode(F.coalesce(content, F.lit("")), "UTF-8"), 256))


def spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches, leftmost first, in code points, end exclusive.

    The text between the matches gives the distances, so positions need no
    code outside the engine.
    """
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else hits
    steps = F.zip_with(
        F.arrays_zip(hits.alias("hit"), values.alias("value")), F.split(text, rule.pattern, -1),
        lambda match, gap: F.struct(F.length(gap).alias("gap"), F.length(match["hit"]).alias("hit"),
                                    F.length(match["value"]).alias("value")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["hit"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["value"] >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    empty = F.from_json(F.lit("[]"), _SPANS)
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))
    # The text after the last match has no match beside it.
    found = F.aggregate(F.filter(steps, lambda x: x["hit"].isNotNull()), start, step,
                        lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's entries; a new, empty ledger is made where there is none."""
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan(versions: DataFrame, ledger: str, key: str, content: str,
         rules: tuple[Rule, ...] = RULES) -> int:
    """Scan what ``ledger`` does not know yet; returns the number of blobs.

    ``versions`` holds one row per stored version of any path. Each new pair of blob and rule version is scanned once and
    appended to the ledger in one write, so a run that stops leaves the ledger
    as it was and can simply be repeated.
    """
    spark = versions.sparkSession
    versions, key = own_ids(versions, key)
    rows = versions.select(F.col(key).alias("key"), F.coalesce(F.col(content), F.lit("")).alias("text"))
    known = (read_ledger(spark, ledger).select(F.col("blob").alias("known"), F.explode(F.map_keys("found")))
             .groupBy("known").agg(F.collect_set("col").alias("rules")))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    holders = (rows.groupBy(blob_of(F.col("text")).alias("blob")).agg(F.min("key").alias("holder"))
               .join(known, F.col("blob") == F.col("known"), "left")
               .select("blob", "holder", F.array_except(wanted, F.coalesce("rules", F.array().cast("array<string>")))
                       .alias("missing"))
               .where(F.size("missing") > 0))
    # The few columns of the holders are hashed, so texts are not sorted.
    fresh = rows.join(holders.hint("shuffle_hash"), F.col("key") == F.col("holder"))
    entries = F.map_from_entries(F.filter(
        F.array(*[F.struct(F.lit(r.key).alias("key"),
                           F.when(F.array_contains("missing", r.key), spans(F.col("text"), r))
                           .alias("value")) for r in rules]),
        lambda entry: entry["value"].isNotNull()))
    before = spark.read.schema(LEDGER).parquet(ledger).count()
    fresh.select("blob", entries.alias("found")).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).count() - before


def findings(versions: DataFrame, ledger: str, key: str, content: str,
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What the ledger knows of every version: ``key``, one column of spans per rule,
    named as the rule, and the address ``blob``. Rules that found nothing give
    empty arrays."""
    spark = versions.sparkSession
    entries = spark.read.schema(LEDGER).parquet(ledger)
    empty = F.from_json(F.lit("[]"), _SPANS)
    # A blob has one entry for each run that scanned it with new rules.
    by_blob = (entries.where(F.exists(F.map_values("found"), lambda s: F.size(s) > 0))
               .groupBy(F.col("blob").alias("_blob"))
               .agg(*[F.max(F.element_at("found", r.key)).alias(r.name) for r in rules]))
    paths = versions.select(F.col(key).alias("_key"), blob_of(F.col(content)).alias("_address"))
    return (paths.join(by_blob, F.col("_address") == F.col("_blob"), "left")
            .select(F.col("_key").alias(key),
                    *[F.coalesce(F.col(r.name), empty).alias(r.name) for r in rules],
                    F.col("_address").alias("blob")))


def ordered_spans(rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of a row of ``findings`` as ``start, rule, end``, by start and
    then in the order of the rules."""
    return F.array_sort(F.flatten(F.array(*[
        F.transform(F.col(r.name), _tagged(n)) for n, r in enumerate(rules)])))


def _tagged(number: int):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("rule"), s["end"].alias("end"))


def written(spans_: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text, ``rule:start:end`` joined by commas."""
    names = F.array(*[F.lit(r.name) for r in rules])
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(
        ":", F.get(names, s["rule"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text",
           rules: tuple[Rule, ...] = RULES, mark: str = "<secret>") -> DataFrame:
    """``docs`` with every found span replaced by ``mark``.

    Overlapping spans become one mark. Documents without findings keep their
    text as it is; all columns stay. Findings belong to a text; the id beside it
    only spreads texts with many copies, and may be missing or repeated.
    """
    some = (found.where(F.greatest(*[F.size(r.name) for r in rules]) > 0)
            .select(F.col(key).alias("_key"), F.col("blob").alias("_blob"), ordered_spans(rules).alias("_spans"))
            .dropDuplicates(["_key", "_blob"]))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(docs[text], (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        apart = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["parts"], F.array(kept, F.lit(mark))))
                        .otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(some["_spans"], start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""),
        F.substring(docs[text], (state["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    joined = docs.join(some.hint("shuffle_hash"), docs[key].eqNullSafe(some["_key"])
                       & (blob_of(docs[text]) == some["_blob"]), "left")
    return joined.select(*[F.when(some["_spans"].isNull(), docs[c]).otherwise(clean).alias(c)
                           if c == text else docs[c] for c in docs.columns])
