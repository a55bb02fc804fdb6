"""Quality rules as a ledger: every rule is measured once, its failures are bits, and policies are masks.

The ledger keeps a document's measurements and one bit for each rule it fails. A policy names the rules
that count, so a new version of a policy, or what a rule contributes to it, is worked out
from the stored bits without reading a text again. Everything is Spark SQL expressions.

A null or empty text has no words and fails the rule on few words. Rows are judged one by one, so
repeated ones get the same result, and an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Callable[[Column], Column]


#: A rule's place is its bit in the ledger: new rules go to the end, and none is ever taken out.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)

#: The rules of each version of a policy.
POLICIES = {
    "length-and-repetition-1": ("few_words", "repeated_words"),
    "prose-1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "long_words"),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words that lie in a window of consecutive words which occurs twice or more.

    Windows are sorted by hash, so equal ones are neighbours and no pairs are compared. Each repeated
    window then adds the words up to the next one's start.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - (window - 1), F.lit(0)))
    hashed = F.transform(
        starts, lambda w, i: F.struct(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, window))).alias("hash"), i.alias("at"))
    )

    def repeated(windows: Column) -> Column:
        same = F.filter(windows, lambda w, i: (F.get(windows, i - 1)["hash"] == w["hash"]) | (F.get(windows, i + 1)["hash"] == w["hash"]))
        return F.sort_array(F.transform(same, lambda w: w["at"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)

    return let(F.sort_array(hashed), lambda windows: let(repeated(windows), covered))


def measurements(text: Column) -> Column:
    """What the rules look at, as one struct."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
        }
        return F.struct(*(v.cast("long").alias(k) for k, v in values.items()))

    return let(words, lambda w: let(lines, lambda n: measured(w, n)))


def ledger_entry(text: Column) -> Column:
    """The measurements of a text and ``failed``, a bit for each rule it fails."""

    def with_bits(m: Column) -> Column:
        bits = [F.when(rule.fails(m), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES)]
        failed = bits[0]
        for bit in bits[1:]:
            failed = failed.bitwiseOR(bit)
        return F.struct(m.alias("measured"), failed.alias("failed"))

    return let(measurements(text), with_bits)


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements, and ``failed``."""
    return docs.select("doc_id", ledger_entry(F.col("text")).alias("entry")).select("doc_id", "entry.measured.*", "entry.failed")


def stored_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Writes the ledger to the new folder ``path`` and returns it as read from there, so no text is measured again."""
    rows = ledger(docs)
    rows.write.parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def passes(failed: Column, policy: str) -> Column:
    return failed.bitwiseAND(F.lit(mask(policy))) == 0


def verdicts(rows: DataFrame, policy: str, base: str = "length-and-repetition-1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, which needs both policies to pass."""
    return rows.withColumn("base_failed", ~passes(F.col("failed"), base)).withColumn("kept", passes(F.col("failed"), policy) & ~F.col("base_failed"))


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that would stay without it.

    Documents are first counted by their failed bits, which leaves 2 ** rules rows at most.
    """
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).alias("bit")) for i, r in enumerate(RULES) if r.name in POLICIES[policy])))
    each = counts.select("failed", "n", rules.alias("r")).select("failed", "n", "r.*")
    fails, alone = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed") == F.col("bit")
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("n_failed"), F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("n_only_this_rule")
    )


def documents_kept(docs: DataFrame, policy: str) -> DataFrame:
    """The documents that pass a policy, all columns as they are."""
    return docs.where(passes(ledger_entry(F.col("text"))["failed"], policy))
