"""Dropping lines that repeat an earlier line of the corpus, exactly or but for one word.

Everything is expressed in built-in DataFrame functions. Lines that could have a near copy are
found by their halves: an edit of one word leaves the first or the last half of a line as it
was. These lines emit a hashed key for each way to leave out one word, and one for the whole
line. Lines that become equal are joined through the earliest of them, never pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.llm.tables import broadcast_if_small
from shopcast.runtime import materialize, stored_copy

#: Shorter lines, such as headings and list items, go only if they are equal to an earlier one.
MIN_WORDS = 6

#: All characters that Unicode counts as blank.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def is_blank(text: str) -> Column:
    """Whether a column of texts has nothing but blanks."""
    return F.ltrim(text, F.lit(BLANKS)) == ""


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with repeated lines taken out of `text`, and their number as `removed_lines`.

    A line goes if an earlier line of the corpus, by doc_id and then by place in the text, is
    equal or, if both have min_words words, differs by one word inserted, left out or replaced.
    Words are what single spaces part. Blank lines stay. A text of which nothing is left becomes
    empty; a NULL text stays NULL. Rows without a doc_id are neither changed nor compared, and rows
    that repeat a doc_id are taken as one document. All other columns are kept.
    """
    lines = stored_copy(_lines(docs, min_words), "corpus_lines", compression="zstd")
    first = F.min("at").alias("first")
    repeated = lines.groupBy("line_a", "line_b").agg(first, F.count("*").alias("n")).where("n > 1").drop("n")
    near = _near_copies(lines.where("line IS NOT NULL"))
    verdicts = stored_copy(
        repeated.join(near, ["line_a", "line_b"], "full").select(
            "line_a", "line_b", F.when(F.col("near").isNull(), F.col("first")).alias("kept")
        ),
        "line_verdicts",
    )
    removed = stored_copy(
        lines.join(broadcast_if_small(verdicts), ["line_a", "line_b"])
        .where("kept IS NULL OR kept <> at")
        .groupBy(F.col("at.doc_id").alias("_line_doc"))
        .agg(F.collect_set("at.line_no").alias("_removed")),
        "removed_lines",
    )
    kept_lines = "filter(split(text, '\\n'), (line, i) -> NOT array_contains(_removed, i))"
    joined = docs.join(broadcast_if_small(removed, "size(_removed)"), docs["doc_id"] == F.col("_line_doc"), "left")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(F.expr(kept_lines), "\n"))
    others = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"]
    return joined.select(*others, F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line that isn't blank, with its place `at` and a 128-bit hash in two columns.

    Lines of min_words or more have their text, too, and hashes of their halves.
    """
    halves = """flatten(transform(array(n_words, n_words - 1), n -> array(
                    xxhash64(n, 'first', substring_index(line, ' ', n div 2)),
                    xxhash64(n, 'last', substring_index(line, ' ', CAST(n div 2 - n AS INT))))))"""
    is_long = F.col("n_words") >= min_words
    return (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("n_words", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
        .where(~is_blank("line"))
        .select(
            F.struct("doc_id", "line_no").alias("at"),
            F.when(is_long, F.col("line")).alias("line"),
            F.when(is_long, F.expr(halves)).alias("halves"),
            F.xxhash64("line").alias("line_a"),
            F.xxhash64(F.lit("second"), "line").alias("line_b"),
        )
    )


def _near_copies(lines: DataFrame) -> DataFrame:
    """The lines with an earlier line one word away: line_a, line_b and a true column `near`."""
    halves = F.explode("halves").alias("half")
    shared = (
        lines.select(halves, "line_a")
        .groupBy("half")
        .agg(F.min("line_a").alias("least"), F.max("line_a").alias("most"))
        .where("least <> most")
        .select("half")
    )
    candidates = stored_copy(
        lines.select("at", "line", "line_a", "line_b", halves)
        .join(broadcast_if_small(stored_copy(shared, "shared_halves")), "half", "left_semi")
        .groupBy("line_a", "line_b")
        .agg(F.min("at").alias("at"), F.first("line").alias("line")),
        "near_line_candidates",
    )
    variants = materialize(_variants(candidates))
    earliest = variants.groupBy("variant").agg(
        *[F.min(F.when(F.col("role") == role, F.col("at"))).alias(role) for role in ("replaced", "longer", "whole")]
    )
    earlier = F.expr("CASE role WHEN 'replaced' THEN replaced WHEN 'longer' THEN whole ELSE longer END")
    pairs = (
        variants.join(earliest.where("replaced IS NOT NULL OR (longer IS NOT NULL AND whole IS NOT NULL)"), "variant")
        .select("at", earlier.alias("earlier"))
        .where("earlier < at")
        .distinct()
    )
    texts = candidates.select(F.col("at").alias("earlier"), F.split("line", " ").alias("theirs"))
    return (
        candidates.withColumn("mine", F.split("line", " "))
        .join(pairs, "at")
        .join(texts, "earlier")
        .where(_one_word_apart("mine", "theirs"))
        .select("line_a", "line_b", F.lit(True).alias("near"))
        .distinct()
    )


def _variants(candidates: DataFrame) -> DataFrame:
    """Hashed keys of each line without one of its words, and of the whole line.

    A key combines the hashes of the words with their places. Leaving out a word moves those
    behind it forward, so a key is made of the words before it in their places and of those
    behind it one place earlier, both taken from running totals. Each variant serves two
    joins: with lines that had another word in the same place, and with whole lines.
    """
    line = "PARTITION BY at ORDER BY i ROWS UNBOUNDED PRECEDING"
    words = (
        candidates.select("at", F.posexplode(F.split("line", " ")).alias("i", "word"))
        .select("at", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
        .select(
            "at",
            "i",
            F.expr(f"bit_xor(here) OVER ({line}) ^ here").alias("before"),
            F.expr(f"bit_xor(moved) OVER (PARTITION BY at) ^ bit_xor(moved) OVER ({line})").alias("behind"),
            F.expr("bit_xor(here) OVER (PARTITION BY at)").alias("total"),
        )
    )
    return words.select(
        "at",
        F.explode(
            F.expr(
                """array_compact(array(
                       struct(xxhash64(before ^ behind, i) AS variant, 'replaced' AS role),
                       struct(before ^ behind AS variant, 'longer' AS role),
                       CASE WHEN i = 0 THEN struct(total AS variant, 'whole' AS role) END))"""
            )
        ).alias("key"),
    ).select("at", "key.*")


def _one_word_apart(a: str, b: str):
    """Whether the common start and end of two word lists cover all but one word of the longer."""
    common = "(coalesce(nullif(array_position(zip_with({0}, {1}, (x, y) -> x <=> y), false), 0), size({0}) + 1) - 1)"
    start, end = common.format(a, b), common.format(f"reverse({a})", f"reverse({b})")
    return F.expr(f"abs(size({a}) - size({b})) <= 1 AND {start} + {end} >= greatest(size({a}), size({b})) - 1")
