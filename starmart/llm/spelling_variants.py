"""Spelling variants: words of a corpus that differ in one letter, grouped under the form that is far more frequent.

A word's letters, counted but not ordered, form a binary vector: one bit per letter and repetition. One inserted,
deleted or replaced letter changes at most two bits. The alphabet is cut into parts, and two changed bits touch at most
two of them, so near words agree on all letters outside some pair of parts. Each pair of parts gives one signature: the letters
that lie outside. Near words share a signature exactly, which an equality join finds.

One change also leaves the first four letters or the last three in place. A signature is therefore joined together
with each of these ends, which keeps anagrams apart. The edit distance then decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from starmart.sources.files import new_scratch_dir

#: Letters of words: A-Z, a-z and U+00C0 to U+00FF.
LETTER = "[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts of the alphabet. More parts make finer signatures, but more of them.
PARTS = 5
#: Letters at the start and the end of which one change leaves one in place, for words of seven letters or more.
START, END = 4, 3
LEAST_LETTERS = START + END


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared folder for intermediate tables and read from there."""
    path = new_scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def document_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least ``least_letters`` letters, A-Z in lower case."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"({LETTER}{{{least_letters},}})")))
    words = docs.select("doc_id", run.alias("word"))
    return words.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", CAPITALS, SMALL)).otherwise(F.col("word")))


def alphabet_parts(words: DataFrame, parts: int = PARTS) -> list[str]:
    """The letters of all words, dealt out to parts of about equal use."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()  # one row per letter
    dealt, used = [""] * parts, [0] * parts
    for letter, n in sorted(letters, key=lambda r: (-r[1], r[0])):
        least = used.index(min(used))
        dealt[least] += letter
        used[least] += n
    return dealt


def signatures(word: Column, parts: list[str]) -> Column:
    """One key per pair of alphabet parts and end of the word: equal for words that differ in one letter, for some pair and end."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    ends = [F.substring(word, 1, START), F.right(word, F.lit(END))]
    return F.array(*[F.xxhash64(F.lit(2 * pair + side), F.translate(letters, "".join(left_out), ""), end)
                     for pair, left_out in enumerate(combinations(parts, 2)) for side, end in enumerate(ends)])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ in one letter, in both directions.

    ``words`` has distinct ``word`` values of seven letters or more and their frequency ``n``. It is read several times, so pass a
    stored table.
    """
    keyed = words.select("word", "n", F.explode(signatures(F.col("word"), alphabet_parts(words))).alias("key"))
    one, two = keyed.alias("one"), keyed.alias("two")
    met = one.join(two, (F.col("one.key") == F.col("two.key")) & (F.col("one.word") < F.col("two.word")) &
                   (F.levenshtein("one.word", "two.word", 1) == 1))
    pairs = met.select(F.struct("one.word", "one.n").alias("a"), F.struct("two.word", "two.n").alias("b")).distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("p")).select("p.a.word", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def root_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts with the word's ``form``. Chains must not be circular."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each rare spelling.

    Args:
        words: one row per occurrence, ``word``; other columns are ignored. Null words and those of less than seven letters are left out.
        ratio: how many times as frequent a word's form is at least.

    Returns one row per distinct word that occurs twice or more: ``word``; ``n``, how often; ``n_near``, the number of such
    words that differ from it in exactly one inserted, deleted or replaced letter; ``form``, the most frequent of them (of equal
    ones the first in code-point order) if it is frequent enough, else null; ``form_n``, how often that occurs; ``root``, where
    following forms ends, or the word itself. An empty table gives an empty result.
    """
    counts = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    counts = stored(counts, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counts.join(near, "word", "left").withColumn("usual", -F.col("best.order") >= F.col("n") * ratio)
    found = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(F.col("usual"), F.col("best.near")).alias("form"),
                                 F.when(F.col("usual"), -F.col("best.order")).alias("form_n")), "near-words")
    roots = root_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
