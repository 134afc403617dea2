"""Secrets in texts: sure matches, and weak ones that their counterparts confirm.

Assignments, access keys and long hex runs are reported as they are.  A shorter
assigned secret or a bare 40-character key is only a weak candidate: it is
reported when an identifier and an endpoint stand near it, as the parts of one
credential do.  For a 40-character key an access key's id nearby is enough, since
the two make a whole credential.  Candidates meet their counterparts in an interval
join on text stretches of ``SCOPE`` characters, each of which is reduced to its
outermost positions first, so a text full of identifiers makes no pairs.

Positions come from built-in functions alone: a text split at a pattern gives
the lengths between matches, and running sums of those give the places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestshelf.session import work_dir
from bestshelf.sources.tables import read_table

#: How far from a weak candidate its counterparts may begin, in code points.
SCOPE = 256
MASK = "[secret]"

_NAMED = r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}"""
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
#: Sure kinds in the order of their listing, then the parts of weak credentials.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "key40": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "identifier": r"(?i:client_?id|username|account_?id)" + _NAMED,
    "access_id": r"(?i:access_?key_?id)" + _NAMED,
    "endpoint": r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]{4,}",
}
SURE = ("assign", "access", "hex")
MIN_ASSIGNED, MIN_WEAK = 12, 6


def _kind_order(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, [*SURE, "linked"])), kind)


def _matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """row, doc_id, kind, start, end, value_length of every match; one row without kind if none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [F.struct(F.lit(kind).alias("kind"),
                      F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                      F.transform(F.split(text, pattern, -1), F.length).alias("gaps"))
             for kind, pattern in PATTERNS.items()]
    hits = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.filter(F.array(*found), lambda k: F.size(k["found"]) > 0).alias("kinds"))
            .select("row", "doc_id", F.explode_outer("kinds").alias("k"))
            .select("row", "doc_id", F.col("k.kind").alias("kind"), F.posexplode_outer(
                F.arrays_zip(F.col("k.gaps").alias("gap"), F.col("k.found").alias("found")))
                .alias("place", "m"))
            .where(F.col("kind").isNull() | F.col("m.found").isNotNull())
            .select("row", "doc_id", "kind", "place", F.col("m.gap").alias("gap"),
                    F.length("m.found").alias("length"),
                    F.when(F.col("kind") == "assign",
                           F.length(F.regexp_extract("m.found", ASSIGN, 2)))
                    .alias("value_length")))
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return hits.select("row", "doc_id", "kind", (end - F.col("length")).alias("start"),
                       end.alias("end"), "value_length")


def _linked(matches: DataFrame) -> DataFrame:
    """The weak candidates near which the other parts of a credential begin."""
    stretch = F.floor(F.col("start") / SCOPE)
    parts = (matches.where(F.col("kind").isin("identifier", "access_id", "access", "endpoint"))
             .groupBy("row", stretch.alias("stretch"), F.col("kind").alias("part"))
             .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    weak = (matches.where((F.col("kind") == "key40") | (
        (F.col("kind") == "assign") & F.col("value_length").between(MIN_WEAK, MIN_ASSIGNED - 1)))
        .select("row", "doc_id", "kind", "start", "end", F.explode(
            F.sequence(stretch - 1, stretch + 1)).alias("stretch")))
    near = ((F.col("last") >= F.col("start") - SCOPE) & (F.col("first") <= F.col("start") + SCOPE))
    return (weak.join(parts, ["row", "stretch"]).where(near)
            .groupBy("row", "doc_id", "kind", "start", "end")
            .agg(F.bool_or(F.col("part") == "endpoint").alias("endpoint"),
                 F.bool_or(F.col("part") != "endpoint").alias("identifier"),
                 F.bool_or(F.col("part").isin("access_id", "access")).alias("access"))
            .where("endpoint AND identifier OR access AND kind = 'key40'")
            .select("row", "doc_id", F.lit("linked").alias("kind"), "start", "end"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and ``spans``, an array of (start, kind_no, kind, end).

    Kinds are assign, access, hex and linked; positions count code points, the end
    is exclusive, and spans are sorted by start, then kind.  Null and empty texts
    have no spans.  Rows repeated with the same id, or without one, keep a row each.
    """
    work_dir(docs.sparkSession)
    matches = _matches(docs, id_col, text_col).checkpoint(eager=True)
    sure = matches.where(F.col("kind").isNull() | (
        F.col("kind").isin(*SURE)
        & ((F.col("kind") != "assign") | (F.col("value_length") >= MIN_ASSIGNED))))
    rows = matches.select("row", "doc_id", F.lit(None).cast("string").alias("kind"),
                          F.lit(None).cast("long").alias("start"),
                          F.lit(None).cast("long").alias("end")).distinct()
    spans = sure.select(*rows.columns).unionByName(_linked(matches)).unionByName(rows)
    span = F.struct("start", _kind_order(F.col("kind")).alias("kind_no"), "kind", "end")
    return (spans.groupBy("row", "doc_id")
            .agg(F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span)))
                 .alias("spans")).drop("row"))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every reported span of the text replaced by ``MASK``.

    Spans belong to a text, not to an id, so ids may be missing or repeated.
    """
    text = F.col(text_col)
    digest = F.sha2(text, 256)
    texts = docs.select(digest.alias("digest"), text.alias("text"))
    spans = (find_secrets(texts, "digest", "text").where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("__id"), F.explode("spans").alias("s"))
             .select("__id", "s.start", "s.end", "s.kind_no").distinct())
    before = (Window.partitionBy("__id").orderBy("start", "kind_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    kept = (spans.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
            .groupBy("__id").agg(
                F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("from"), F.struct(
                    F.col("from").cast("int").alias("from"), F.col("start").cast("int").alias("to")))))
                .alias("__kept"), F.max("end").cast("int").alias("__tail")))
    pieces = F.concat(
        F.transform("__kept", lambda k: F.substring(text, k["from"] + 1, k["to"] - k["from"])),
        F.array(F.substring(text, F.col("__tail") + 1, F.length(text))))
    masked = F.when(F.col("__tail").isNull(), text).otherwise(F.array_join(pieces, MASK))
    return (docs.join(kept, digest == F.col("__id"), "left")
            .select(*[masked.alias(c) if c == text_col else docs[c] for c in docs.columns]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts, a digest of the sure spans, all spans."""
    spans = find_secrets(read_table(spark, data_dir, "documents"))
    sure = F.filter("spans", lambda s: s["kind"] != "linked")

    def listed(array: Column) -> Column:
        return F.array_join(F.transform(array, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(kind).alias(f"n_{kind}") for kind in SURE]
    return spans.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
