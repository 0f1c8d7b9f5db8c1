"""Find benchmark passages in training texts by exact word windows, and remove them.

Every task holds the benchmark's windows as a set. A document is scanned at
widely spaced words first: any full window contains a shorter run that starts
on one of them, so few hashes per text decide whether it can hold a window.
Only such texts are compared window by window. Texts are never shuffled. A
benchmark too large to hold is joined with the runs instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Distinct benchmark windows that every task may hold.
LARGEST_SET = 50_000
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WINDOWS = "array<struct<start:int,length:int,gram:string>>"


def normal_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A-Z lower-cased; none for null."""
    words = F.split(F.translate(text, _LETTERS, _LETTERS.lower()), _BETWEEN)
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def _starts(length: int, step: int = 1) -> Column:
    """Every ``step``-th place (from 1) in ``words`` at which ``length`` words follow."""
    last = F.size("words") - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _run(length: int, words: Column | str = "words") -> Callable[[Column], Column]:
    """Hash of the run of ``length`` words that starts at a place."""
    return lambda start: F.xxhash64(F.slice(words, start, length))


def _among(values: list, of: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda x: of(x).isin(values)


def _runs_of(grams: DataFrame, length: int, half: int) -> DataFrame:
    """Hashes of all runs of ``half`` words in windows of ``length``."""
    return grams.where(F.col("length") == length).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(length - half + 1)), _run(half, F.split("gram", " ")))).alias("run")).distinct()


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``length, gram, item_id`` of each distinct window; a shorter item is one window, one without words none."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where("size(words) > 0")
    return (items.withColumn("length", F.least(F.size("words"), F.lit(window)))
            .select("item_id", "length", "words", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("start"))
            .select("length", F.expr("array_join(slice(words, start, length), ' ')").alias("gram"), "item_id").distinct())


def find_benchmark_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                           largest_set: int = LARGEST_SET) -> DataFrame:
    """Add ``n_words`` and ``windows`` to ``docs(text, ...)``; every other column and row stays.

    ``windows`` lists each occurrence of a window of ``benchmark(item_id,
    text)``: its first word (from 1), length and words. Null and blank texts
    have no words; neither they nor an empty benchmark give hits. Columns
    already named ``n_words`` or ``windows`` are replaced.
    """
    grams = benchmark_windows(benchmark, window).select("length", "gram").distinct()
    held = grams.limit(largest_set + 1).collect()
    kept = [c for c in docs.columns if c not in ("n_words", "windows")]
    # Exploding one array of words keeps the optimiser from splitting the text anew for each word.
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"),
                        F.explode_outer(F.array(normal_words(F.col("text")))).alias("words"))
    lengths = sorted({r["length"] for r in (held if len(held) <= largest_set else grams.select("length").distinct().collect())})
    # A window of n words holds a run of half its length at one of every n - half + 1 places.
    runs = {n: ((n + 1) // 2, n - (n + 1) // 2 + 1) for n in lengths}
    none = F.array().cast(_WINDOWS)

    def occurrences(n: int, is_window) -> Column:
        at = F.transform(_starts(n), lambda i: F.struct(i.alias("start"), F.lit(n).alias("length"),
                                                        F.array_join(F.slice("words", i, n), " ").alias("gram")))
        return F.filter(at, is_window)

    if len(held) <= largest_set:
        scanned = none
        for n in lengths:
            own = [r["gram"] for r in held if r["length"] == n]
            half, step = runs[n]
            wanted = [r["run"] for r in _runs_of(grams, n, half).collect()]
            possible = F.exists(_starts(half, step), _among(wanted, _run(half)))
            found = F.when(possible, occurrences(n, _among(own, lambda x: x["gram"]))).otherwise(none)
            scanned = F.concat(scanned, found) if n != lengths[0] else found
        return texts.select("doc.*", F.size("words").alias("n_words"), scanned.alias("windows"))

    texts = texts.withColumn("_row", F.xxhash64("doc"))
    found = None
    for n, (half, step) in runs.items():
        own = grams.where(F.col("length") == n)
        possible = (texts.select("_row", F.explode(F.transform(_starts(half, step), _run(half))).alias("run"))
                    .join(_runs_of(grams, n, half), "run").select("_row").distinct())
        here = (texts.join(possible, "_row", "left_semi").dropDuplicates(["_row"])
                .select("_row", F.explode(occurrences(n, lambda x: F.lit(True))).alias("window"))
                .join(own.select(F.col("gram").alias("_gram")), F.col("window.gram") == F.col("_gram"), "left_semi"))
        found = here if found is None else found.union(here)
    windows = found.groupBy("_row").agg(F.sort_array(F.collect_list("window")).alias("windows"))
    return texts.join(windows, "_row", "left").select(
        "doc.*", F.size("words").alias("n_words"), F.coalesce("windows", none).alias("windows"))


def words_hit(windows: Column) -> Column:
    """How many words the occurrences in ``windows`` cover."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        windows, lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))))


def benchmark_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each row of ``docs(doc_id, text)`` shares with a benchmark: ``doc_id, n_words, n_hit, items``.

    ``n_hit`` counts the words inside occurring windows and ``items`` lists the
    ids (as strings, sorted) of the items that own them; items without an id
    count their hits but are not listed.
    """
    found = (find_benchmark_windows(docs.select("doc_id", "text"), benchmark, window)
             .select(F.monotonically_increasing_id().alias("_row"), "doc_id", "n_words", "windows",
                     words_hit(F.col("windows")).alias("n_hit"))
             .select("_row", "doc_id", "n_words", "n_hit",
                     F.explode_outer(F.array_distinct(F.transform("windows", lambda x: x["gram"]))).alias("gram")))
    owners = benchmark_windows(benchmark, window).select("gram", F.col("item_id").cast("string").alias("item"))
    return (found.join(owners, "gram", "left").groupBy("_row", "doc_id", "n_words", "n_hit")
            .agg(F.sort_array(F.collect_set("item")).alias("items")).drop("_row"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that contain no window of the benchmark."""
    return find_benchmark_windows(docs, benchmark, window).where("size(windows) = 0").select(
        *[F.col(f"`{c}`") for c in docs.columns])
