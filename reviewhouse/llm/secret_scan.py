"""Find leaked credentials: a cheap pattern proposes, a random forest rejects false positives.

Candidates are long runs of characters that keys are made of, and values of
any characters that are assigned to a credential's name or stand as a URL's
password. The forest learns from labelled findings how secrets differ from card numbers, names of
files, identifiers and words: by length, by how the characters change from one
to the next, by how much of them a dictionary explains, by signs of a path,
and by the words around.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An equals sign belongs to a value only as padding at its end; elsewhere it parts a name from its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=\-]))?")
#: Labelled findings that training reads at most, and frequent words in the dictionary.
TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 5_000
#: Characters kept on either side of a candidate.
AROUND = 40
# Words that name credentials.
NAMING = ("token", "secret", "passw", "pwd", "credential", "apikey", "api_key", "api-key", "access_key", "private", "auth")
_NAME = f"(?:{'|'.join(NAMING)})[a-z0-9_-]*"
#: Values after a credential's name, quoted or up to the next blank, and passwords in URLs.
ASSIGNED = re.compile(rf"""{_NAME}["']?\s*(?:=>|[=:])\s*(?:"([^"\n]{{6,200}})"|'([^'\n]{{6,200}})'|([^\s"']\S{{5,}}))"""
                      r"""|://[^\s:/@]*:([^\s/@]{6,})@""", re.I)
# Keys that their first characters tell.
_KNOWN_KEYS = "^(A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})$"
# Commit hashes, SHA-256 checksums and UUIDs.
_PUBLIC_IDS = "(?i)^([0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
REPLACEMENT = "[REDACTED]"
_FINDING = "start int, value string, before string, after string"
_KINDS = str.maketrans({**dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"),
                        **dict.fromkeys("0123456789", "9")})


def _assigned(text: str) -> Iterator[tuple[int, int]]:
    """Where values stand that a credential's name or a URL introduces."""
    for x in ASSIGNED.finditer(text):
        start, end = x.span(x.lastindex)
        if x.lastindex == 3:
            # In a query string the next parameter ends the value; in prose and code, closing marks aren't part of it.
            name = re.search(r"[?&][\w.-]*$", text[max(0, x.start() - AROUND):x.start() + 1])
            value = re.split("[&#]", x[3])[0] if name else x[3]
            end = start + len(re.split("[\"'<]", value)[0].rstrip(".,;:)]}"))
        if end - start >= 6:
            yield start, end


def candidates(text: str) -> list[tuple[int, str, str, str]]:
    """(place, value, text before, text after) of assigned values, and of other runs with a digit or mixed case inside."""
    spans = list(_assigned(text))
    inside, k = [], 0
    for x in CANDIDATE.finditer(text):
        while k < len(spans) and spans[k][1] <= x.start():
            k += 1
        if k < len(spans) and spans[k][0] < x.end():
            continue
        if any(c.isdigit() for c in x[0]) or not (x[0][1:].islower() or x[0].isupper()):
            inside.append(x.span())
    return [(start, text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND])
            for start, end in sorted(spans + inside)]


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, start, value, before, after`` for each candidate in ``docs(doc_id, text)``; ``start`` counts from 0."""
    @F.pandas_udf(f"array<struct<{_FINDING.replace(' ', ':').replace(',:', ',')}>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: [dict(zip(("start", "value", "before", "after"), x, strict=True))
                                          for x in candidates(text or "")])
    return docs.select("doc_id", F.explode(find("text")).alias("found")).select("doc_id", "found.*")


def describe(value: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The forest's view of one finding."""
    kinds, n = value.translate(_KINDS), len(value)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n
    spread = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    low, covered, at = value.lower(), 0, 0
    while at < n:
        size = next((k for k in range(min(12, n - at), 3, -1) if low[at:at + k] in dictionary), 0)
        covered, at = covered + size, at + max(size, 1)
    near = before.lower()
    return [float(n), changes, spread, kinds.count("9") / n, kinds.count("A") / n, covered / n,
            value.count("/") + value.count("_") + value.count("-"), float(before[-1:] in "/.@" and before != ""),
            float(after[:1] in ("/", ".", "@") and after != ""), float(any(word in near for word in NAMING)),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(before[-1:] in ("'", '"')),
            float(all(c in "0123456789abcdefABCDEF" for c in value))]


def _described(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    shared = findings.sparkSession.sparkContext.broadcast(dictionary)

    @F.pandas_udf("array<double>")
    def view(value: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([describe(v, b or "", a or "", shared.value)
                          for v, b, a in zip(value, before, after, strict=True)], dtype=object)
    return findings.withColumn("features", array_to_vector(view("value", "before", "after")))


def _undoubted() -> Column:
    """Whether a finding is surely a secret: a known form of key, or letters and digits given to a credential's name."""
    named = F.lower("before").rlike(f"{_NAME}[\"']?\\s*(=>|[=:])\\s*[\"']?$") | F.col("before").rlike("://[^\\s:/@]*:$")
    # Tokens may be counted, so a mere number is sure only as a password.
    mixed = F.col("value").rlike("[0-9]") & (F.col("value").rlike("[A-Za-z]")
                                             | F.lower("before").rlike("(passw|pwd)[a-z0-9_-]*[\"']?\\s*(=>|[=:])\\s*[\"']?$"))
    # Calls, lookups and placeholders stand for a value elsewhere.
    elsewhere = ~F.col("before").rlike("[\"']$") & F.col("value").rlike("^[$<{%]|[A-Za-z0-9_][(\\[]")
    return F.coalesce((named & mixed & ~elsewhere) | F.col("value").rlike(_KNOWN_KEYS), F.lit(False))


def label_findings(found: DataFrame) -> DataFrame:
    """Label findings that leave no doubt: ``value, before, after, secret``.

    Values with letters and digits that are assigned to a credential's name and
    keys of a known form are secrets. Numbers, words and names of things are
    not, where nothing names a credential. The rest stays unlabelled, above all
    bare values that look like keys. Each secret is also given without its
    surroundings, so that the forest learns to know keys that stand bare.

    Commit hashes, checksums and UUIDs look like keys, but are harmless unless
    a credential's name introduces them. Each secret is therefore joined by
    such ids, made from its hash, as examples of what to leave alone.
    """
    near = F.lower("before")
    free = ~near.rlike("[=:]\\s*[\"']?$") & ~near.rlike("|".join(NAMING))
    # Keys change often between letters and digits, or between small and capital letters.
    hops = F.regexp_count("value", F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"))
    humps = F.regexp_count("value", F.lit("[a-z](?=[A-Z])"))
    plain = (hops < 2) & (humps * 6 < F.length("value")) & ~(F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z0-9]{20}"))
    number = ~F.col("value").rlike("[A-Za-z]")
    secret = F.when(_undoubted(), 1).when(free & (number | plain), 0)
    labelled = found.select("value", "before", "after", secret.alias("secret")).where("secret IS NOT NULL")
    digest = F.sha2("value", 256)
    uuid = F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    view = lambda value, before, after, secret: F.struct(value.alias("value"), before.alias("before"), after.alias("after"),
                                                         F.lit(secret).alias("secret"))
    bare = lambda value, secret: view(value, F.lit(" "), F.lit(" "), secret)
    own = view(F.col("value"), F.col("before"), F.col("after"), 1)
    harmless = [bare(F.substring(digest, 1, 40), 0), bare(digest, 0), bare(uuid, 0)]
    views = (F.when(F.col("secret") == 0, F.array(view(F.col("value"), F.col("before"), F.col("after"), 0)))
             .when(F.col("value").rlike(_PUBLIC_IDS), F.array(own, *harmless))
             .otherwise(F.array(own, bare(F.col("value"), 1), *harmless)))
    return labelled.select(F.explode(views).alias("view")).select("view.*")


class SecretScanner:
    """A forest trained on labelled findings, with the dictionary it was trained with."""

    def __init__(self, forest: RandomForestClassificationModel | None, dictionary: frozenset[str]):
        self.forest, self.dictionary = forest, dictionary

    @classmethod
    def fit(cls, findings: DataFrame, most: int = TRAINING_FINDINGS) -> SecretScanner:
        """Learn from ``findings(value, before, after, secret)``, ``most`` rows chosen by hash.

        Half of the rows may be of either label. Without both labels there is
        nothing to learn, and every candidate counts as a secret.
        """
        ranked = findings.where("value IS NOT NULL AND secret IS NOT NULL").select("value", "before", "after", "secret")
        order = F.xxhash64("value", "before", "after")
        chosen = None
        for label in (0, 1):
            own = ranked.where(F.col("secret") == label).orderBy(order).limit(most // 2)
            chosen = own if chosen is None else chosen.union(own)
        chosen = chosen.checkpoint()
        words = (chosen.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), "[^a-z]+")).alias("word"))
                 .where("length(word) BETWEEN 4 AND 12").groupBy("word").count().orderBy(F.desc("count"), "word")
                 .limit(DICTIONARY_WORDS).collect())
        dictionary = frozenset(r["word"] for r in words)
        if chosen.select("secret").distinct().count() < 2:
            return cls(None, dictionary)
        forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=30, maxDepth=6, seed=11)
        return cls(forest.fit(_described(chosen, dictionary)), dictionary)

    def judge(self, found: DataFrame) -> DataFrame:
        """Add the forest's ``probability`` that a finding is a secret."""
        if self.forest is None:
            return found.withColumn("probability", F.lit(1.0))
        judged = self.forest.transform(_described(found, self.dictionary))
        return judged.select(*found.columns, vector_to_array("probability")[1].alias("probability"))


def find_secrets(docs: DataFrame, scanner: SecretScanner, least: float = 0.5) -> DataFrame:
    """The candidates of ``docs(doc_id, text)`` that the forest takes for secrets.

    Returns ``doc_id, start, value, before, after, probability``; null and
    empty texts have none, and each repeated row is reported.
    """
    return scanner.judge(find_candidates(docs.select("doc_id", "text"))).where(F.col("probability") >= least)


def redact(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with every found value replaced, all columns and rows kept.

    Findings are matched by ``doc_id``; rows without one stay as they are.
    """
    values = (secrets.where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.sort_array(F.collect_set("value"), asc=False).alias("_values")))
    text = F.aggregate(F.coalesce("_values", F.array().cast("array<string>")), F.col("text"),
                       lambda text, value: F.replace(text, value, F.lit(REPLACEMENT)))
    return docs.join(values, "doc_id", "left").select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])
