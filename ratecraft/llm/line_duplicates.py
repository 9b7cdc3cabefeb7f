"""Remove lines that repeat an earlier line of any document, word for word or nearly.

Two lines match if the sets of their words have a Jaccard similarity of 0.8 or more. The
words of a line are put in order of rarity. Matching lines must share one of their rarest
words, so only lines that do are compared, and most of those are ruled out by how long the
lines are and how many words follow the shared one. Lines of the same words are compared
as one, and a line is removed if it matches any earlier line, be that removed or not.

To remove a line, one match is enough. Lines are therefore compared with a few early ones
like them first, and two lines that both have a match by then are not compared. Counting
all matches of a line takes every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm import inputs
from ratecraft.llm.near_duplicates import linked_groups
from ratecraft.operators.joins import join_dimension
from ratecraft.session import Workspace, free_shuffles

#: What separates words, besides spaces and the ends of lines.
BLANKS = "\t\v\f\r"
#: Lines with fewer distinct words match only lines of the very same words.
VARIANT_WORDS = 4
#: Similarity in percent, so that limits are whole numbers.
PERCENT = 80
#: Word counts are kept per hash bucket, a power of two.
BUCKETS = 1 << 16
#: Of lines with the same lowest or highest word hash, all are compared with so many of the first.
LEADERS = 8


def line_words(docs: DataFrame) -> DataFrame:
    """Every line with words: at (doc_id, line from 0), its distinct words as hashes, how many, and content.

    ``content`` is a 64-bit hash of the set of words. A word has 32 bits, which keeps this
    table about as large as the compressed texts. In a pair of 100-word lines, two different
    words look equal once in 400,000 times.
    """
    text = F.lower("text")
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    # Two spaces in a row have an empty text between them, which is no word.
    words = F.array_remove(F.array_distinct(F.transform(F.split("text", " "), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))
    return (docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line", "text"))
            .filter(F.trim("text") != "").select(F.struct("doc_id", "line").alias("at"), words.alias("words"))
            .select("at", F.transform("words", lambda w: F.shiftright(w, 32).cast("int")).alias("words"),
                    F.size("words").alias("n"), F.xxhash64(F.sort_array("words")).alias("content")))


def bucket_ranks(lines: DataFrame) -> Column:
    """For each hash bucket, 2^33 times the rank of its number of words: rare before frequent.

    However large the corpus, this is a constant of BUCKETS numbers.
    """
    counts = (lines.select(F.explode("words").alias("w")).groupBy(F.col("w").bitwiseAND(BUCKETS - 1).alias("bucket"))
              .agg(F.count("*").alias("size")).collect())
    ranks = [0] * BUCKETS
    for rank, row in enumerate(sorted(counts, key=lambda r: (r["size"], r["bucket"]))):
        ranks[row["bucket"]] = rank << 33
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def rarest_first(words: Column, ranks: Column) -> Column:
    """``words`` as numbers, sorted from rare to frequent; the order is the same in every line."""
    return F.sort_array(F.transform(words, lambda w: F.get(ranks, w.bitwiseAND(BUCKETS - 1)) + w))


def least_common(n: Column, m: Column) -> Column:
    """The fewest words that lines of ``n`` and ``m`` words share if they match."""
    return F.ceil(PERCENT * (n + m) / F.lit(100 + PERCENT) - 1e-9)


def parities(words: str) -> list[Column]:
    """128 bits of a set of ``words``, as two numbers: each word flips one of them."""
    return [F.expr(f"aggregate({words}, 0L, (a, w) -> a ^ if(w & 64 = {half}, shiftleft(1L, w), 0L))") for half in (0, 64)]


def may_match(a: str, b: str) -> Column:
    """False only if lines ``a`` and ``b`` differ in too many words to match: in fewer bits than in words."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    bits = [F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("even", "odd")]
    return bits[0] + bits[1] <= n + m - 2 * least_common(n, m)


def compared(pairs: DataFrame, lines: DataFrame, scratch: Workspace) -> DataFrame:
    """Those of ``pairs`` (a, b: content) that match by the full sets of words in ``lines``."""
    named = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    words = scratch.write(join_dimension(lines.select("content", "words"), named, "content", "left_semi")
                          .groupBy("content").agg(F.first("words").alias("words")), "words")
    ours = words.select(F.col("content").alias("a"), F.col("words").alias("ours"))
    theirs = words.select(F.col("content").alias("b"), F.col("words").alias("theirs"))
    shared = F.size(F.array_intersect("ours", "theirs"))
    return pairs.join(ours, "a").join(theirs, "b").filter(
        shared >= least_common(F.size("ours"), F.size("theirs"))).select("a", "b")


def prefix_length(n: Column) -> Column:
    """How many of the rarest of ``n`` words any match must share one of."""
    return (n - F.ceil(PERCENT * n / F.lit(100) - 1e-9) + 1).cast("int")


def similar_length(n: str, m: str) -> Column:
    return (PERCENT * F.col(n) <= 100 * F.col(m)) & (PERCENT * F.col(m) <= 100 * F.col(n))


def possible(n: str, place: str, m: str, other: str) -> Column:
    """Length and positional filter: enough words may follow the one that is shared."""
    rest = F.least(F.col(n) - F.col(place), F.col(m) - F.col(other))
    return similar_length(n, m) & (rest >= least_common(F.col(n), F.col(m)))


def word_sets(lines: DataFrame, **marks: Column) -> DataFrame:
    """The different sets of words in ``lines``: content, first (line), copies, n, even, odd, rare, and ``marks``.

    All words stay where they are until pairs are compared; the joins read these short columns.
    """
    rare = F.slice(rarest_first(F.col("words"), bucket_ranks(lines)), F.lit(1), prefix_length(F.col("n")))
    even, odd = parities("words")
    columns = {"n": F.col("n"), "even": even, "odd": odd, "rare": F.when(F.col("n") >= VARIANT_WORDS, rare), **marks}
    return lines.select("at", "content", *[c.alias(name) for name, c in columns.items()]).groupBy("content").agg(
        F.min("at").alias("first"), F.count("*").alias("copies"), *[F.first(name).alias(name) for name in columns])


def possible_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b: content) of different ``sets`` that may match, each once, but none of two ``settled`` ones."""
    # Both sides are the same rows, so Spark shuffles them once.
    rare = sets.select("content", "n", "even", "odd", "settled", F.posexplode("rare").alias("place", "word")).withColumn(
        "word", F.col("word").bitwiseAND((1 << 33) - 1))
    return rare.alias("a").join(rare.alias("b"), F.col("a.word") == F.col("b.word")).filter(
        (F.col("a.content") < F.col("b.content")) & ~(F.col("a.settled") & F.col("b.settled"))
        & possible("a.n", "a.place", "b.n", "b.place") & may_match("a", "b")).select(
        F.col("a.content").alias("a"), F.col("b.content").alias("b")).distinct()


def leader_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b: content) of ``sets`` that may match, a being one of the first with b's lowest or highest word.

    Variants of a line mostly share these words, so nearly all of them meet an earlier one,
    and the pairs are at most ``2 * LEADERS`` times as many as the sets.
    """
    members = sets.filter("rare IS NOT NULL").select(
        "content", "first", "n", "even", "odd", F.explode(F.array("lowest", "highest")).alias("word"))
    place = F.row_number().over(Window.partitionBy("word").orderBy("first"))
    leaders = members.withColumn("place", place).filter(F.col("place") <= LEADERS)
    return leaders.alias("a").join(members.alias("b"), F.col("a.word") == F.col("b.word")).filter(
        (F.col("a.first") < F.col("b.first")) & similar_length("a.n", "b.n") & may_match("a", "b")).select(
        F.col("a.content").alias("a"), F.col("b.content").alias("b")).distinct()


def line_matches(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which lines of ``docs`` (doc_id, text) match: lines and pairs.

    ``lines`` has every line that matches another one: at (doc_id, line), earlier (the first
    line in order of doc_id and line that it matches, or itself), first (the first line of
    the same words) and n_links (how many lines it matches). ``pairs`` has the first lines a
    and b of every two different sets of words that match. Together they hold all matches,
    and a line with many copies takes one row for each.

    Null texts, null ids and lines without words take no part.
    """
    scratch = Workspace(docs.sparkSession)
    lines = scratch.write(line_words(docs.filter("doc_id IS NOT NULL")), "lines")
    sets = scratch.write(word_sets(lines), "sets")
    free_shuffles(docs.sparkSession)
    candidates = scratch.write(possible_pairs(sets.withColumn("settled", F.lit(False))), "pairs")
    free_shuffles(docs.sparkSession)
    matches = compared(candidates, lines, scratch)
    known = sets.select("content", "first", "copies")
    pairs = inputs.stored(
        matches.join(known.toDF("a", "first_a", "copies_a"), "a").join(known.toDF("b", "first_b", "copies_b"), "b"), "matches")
    others = pairs.select(F.col("a").alias("content"), F.col("first_b").alias("other"), F.col("copies_b").alias("n")).union(
        pairs.select("b", "first_a", "copies_a")).groupBy("content").agg(F.min("other").alias("other"), F.sum("n").alias("n"))
    linked = known.join(others, "content", "left").select(
        "content", "first", F.least("first", "other").alias("earlier"),
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")).filter("n_links > 0")
    matched = inputs.stored(lines.select("at", "content").join(linked, "content").drop("content"), "linked")
    scratch.release()
    return (matched,
            pairs.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))


def earlier_matches(lines: DataFrame) -> DataFrame:
    """Those of the ``lines`` of :func:`line_matches` to remove: doc_id, line, and the earlier line's place."""
    return lines.filter("at > earlier").select("at.doc_id", "at.line", F.col("earlier.doc_id").alias("earlier_doc_id"),
                                               F.col("earlier.line").alias("earlier_line"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) to remove: doc_id and line.

    Order is by doc_id, then line. A line is removed if it matches any earlier line, so no
    two lines that are left match. An empty table gives an empty result.
    """
    scratch = Workspace(docs.sparkSession)
    lines = scratch.write(line_words(docs.filter("doc_id IS NOT NULL")), "lines")
    sets = scratch.write(word_sets(lines, lowest=F.array_min("words"), highest=F.array_max("words")), "sets")
    free_shuffles(docs.sparkSession)
    led = compared(scratch.write(leader_pairs(sets), "leader_pairs"), lines, scratch)
    settled = scratch.write(led.select(F.col("b").alias("content")).distinct().withColumn("settled", F.lit(True)), "settled")
    marked = join_dimension(sets.select("content", "n", "even", "odd", "rare"), settled, "content").fillna(False, "settled")
    candidates = scratch.write(possible_pairs(marked), "pairs")
    free_shuffles(docs.sparkSession)
    places = sets.select("content", "first")
    later = compared(candidates, lines, scratch).join(places.toDF("a", "first_a"), "a").join(
        places.toDF("b", "first_b"), "b").filter("first_a <> first_b").select(
        F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")))
    varied = settled.select("content").union(later).distinct().withColumn("varied", F.lit(True))
    # Of a set of words that matches no earlier one, the first line stays.
    known = sets.select("content", "first", "copies").join(varied, "content", "left").filter("varied OR copies > 1")
    removed = inputs.stored(lines.select("at", "content").join(known, "content").filter("varied OR at > first")
                            .select("at.doc_id", "at.line"), "repeated")
    scratch.release()
    return removed


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` taken out of ``text``.

    Documents stay, with an empty text if nothing is left. Rows that share a doc_id lose
    the same lines.
    """
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("__removed"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__removed", i))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(removed, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def line_classes(docs: DataFrame) -> DataFrame:
    """How the documents of ``docs`` (doc_id, text) are linked by matching lines.

    One row per document: doc_id, class_id (the smallest doc_id that matching lines lead to,
    from document to document), n_links (matches of its lines with any others), n_lines,
    n_removed, removed (line numbers) and repeats_of (documents with the earlier lines).
    """
    matched, pairs = line_matches(docs)
    edges = matched.select(F.col("at.doc_id").alias("a"), F.col("first.doc_id").alias("b")).union(
        pairs.select("a.doc_id", "b.doc_id"))
    classes = linked_groups(edges).toDF("doc_id", "class_id")
    links = matched.groupBy("at.doc_id").agg(F.sum("n_links").alias("n_links"))
    removed = earlier_matches(matched).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("line")).alias("removed"),
        F.array_sort(F.collect_set("earlier_doc_id")).alias("repeats_of"))
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return lines.join(classes, "doc_id", "left").join(links, "doc_id", "left").join(removed, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed", "repeats_of")


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat earlier lines, and which documents do they link?"""
    return line_classes(inputs.read(spark, data_dir, "documents"))
