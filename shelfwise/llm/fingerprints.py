"""Document fingerprints from closed syncmers.

Letters are ranked by how rare they are.  A run of SPAN characters is an
anchor if its rarest letter, the first one among equals, stands at its start or
its end.  That depends on nothing outside the run, so a passage has the same
anchors wherever it stands.  A fingerprint keeps the anchors with the smallest
hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SPAN, KEPT = 12, 128
_RARE, _LESS_RARE = "zqxjkvbpZQXJKVBP0-9", "gfmwucyGFMWUCY"
_INNER = SPAN - 1
#: All closed syncmers, overlapping ones too, by the rank of their rarest letter.
ANCHORS = (
    f"(?s)(?=([{_RARE}].{{{_INNER}}}|[{_LESS_RARE}][^{_RARE}]{{{_INNER}}}|[^{_RARE}]{{{_INNER}}}[{_RARE}]"
    f"|[^{_RARE}{_LESS_RARE}]{{{_INNER}}}[^{_RARE}]))"
)


def anchors(text: Column) -> Column:
    """The smallest hashes of the text's distinct anchors, sorted.

    A text without anchors, such as one shorter than SPAN, is one anchor; an
    empty one has none.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(ANCHORS), F.lit(1)), lambda run: F.hash(run))
    whole = F.when(F.char_length(text) > 0, F.array(F.hash(text))).otherwise(F.array().cast("array<int>"))
    some = F.element_at(F.transform(F.array(found), lambda a: F.when(F.size(a) > 0, a).otherwise(whole)), 1)  # evaluates found once
    return F.slice(F.sort_array(F.array_distinct(some)), 1, KEPT)


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among the smallest of two texts' anchors together, 0 to 1; two empty texts are alike."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def written(marks: Column) -> Column:
    """Anchors as hexadecimal text, eight digits each."""
    return F.array_join(F.transform(marks, lambda m: F.lower(F.lpad(F.hex(m.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, marks) with next_text and next_marks, those of the next row by doc_id.

    The first row follows the last.  Rows are dealt into ranges of doc_id, so
    no task sorts them all; only each range's first row is fetched by another.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted({int(b) for b in docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)}) if parts > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.coalesce("doc_id", F.lit(-(2**63))))) if bounds else F.lit(0)
    dealt = docs.withColumn("part", part)
    order = Window.partitionBy("part").orderBy("doc_id", "text")
    rows = dealt.withColumn("marks", anchors(F.col("text"))).withColumn("after", F.lead(F.struct("text", "marks")).over(order))

    firsts = dealt.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id", "text")).alias("row"))
    around = Window.orderBy("part")  # one row for each range
    numbers = firsts.select("part").withColumn("source", F.lead("part").over(around)).withColumn("least", F.min("part").over(Window.partitionBy(F.lit(0))))
    firsts = firsts.select(F.col("part").alias("source"), F.col("row.text").alias("first_text"))
    firsts = numbers.select("part", F.coalesce("source", "least").alias("source")).join(firsts, "source").drop("source")
    rows = rows.join(firsts, "part", "left")
    last = F.col("after").isNull()
    return rows.select(
        "doc_id",
        "text",
        "marks",
        F.when(last, F.col("first_text")).otherwise(F.col("after.text")).alias("next_text"),
        F.when(last, anchors(F.col("first_text"))).otherwise(F.col("after.marks")).alias("next_marks"),
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, to show how much of an edit fingerprints notice.

    The edited text has its last quarter of characters replaced by the first as
    many of the next document.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    edited and to the next text), one row per input row.

    A missing text counts as empty and has an empty fingerprint.  Rows without
    doc_id come first; rows with equal doc_id follow each other by text.  A
    single row is its own next.  Other columns are ignored.
    """
    rows = with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("doc_id", n.cast("bigint").alias("n_chars"), "marks", "next_marks", edited.alias("edited"))
    rows = rows.withColumn("edited_marks", anchors(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("marks")).alias("fingerprint"),
        written(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def fingerprint_documents(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
