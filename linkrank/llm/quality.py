"""Rule ledger for text quality: evaluate every rule once, decide later.

:func:`ledger` measures a text and evaluates every rule of :data:`RULES`. It returns the
measurements with one integer whose bit *i* is set when rule *i* fails. A policy is a bit
mask over the same rules, kept by version in :data:`POLICIES`: a document is rejected when
``failed_rules & mask`` is not zero. New policies and ablations therefore read the stored
integers and never the texts again.

Everything is a column expression, so tables may carry any other columns under any name. A
null text counts as empty and fails the rule on few words. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.expressions import let, words_of

#: Rule name to its failure test over the measurements. A rule's bit is its position here;
#: append new rules at the end, so that stored ledgers stay valid.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 15 * m["n_words"],
}


def mask_of(*rules: str) -> int:
    """The bit mask of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


#: Policy version to the mask of rules that reject a document.
POLICIES: dict[str, int] = {
    "basic": mask_of("few_words", "repeated_words"),
    "standard": mask_of(*RULES),
}


def _repeated_words(words: Column) -> Column:
    """Words inside any three-word window that occurs twice or more in the text.

    Windows are compared by a 64-bit hash. Sorted by hash, a repeated window has an equal
    neighbour; each repeated window then covers the words up to the next one, three at most.
    """

    def covered(starts: Column) -> Column:
        step = F.transform(
            starts,
            lambda s, k: F.least(F.lit(3), F.coalesce(F.try_element_at(starts, k + 2) - s, F.lit(3))),
        )
        return F.aggregate(step, F.lit(0), lambda a, x: a + x)

    def repeated(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]),
        )
        return let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def count(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(numbered), repeated)
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, count)).cast("long")


def measurements(text: Column) -> Column:
    """What the rules look at: a struct of counts for one text."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = F.struct(
        let(words_of(text), of_words).alias("w"),
        let(lines, of_lines).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    return let(
        parts,
        lambda p: F.struct(
            p["w"]["n_words"].alias("n_words"),
            p["w"]["word_chars"].alias("word_chars"),
            p["n_symbols"].alias("n_symbols"),
            p["l"]["n_dup_lines"].alias("n_dup_lines"),
            p["w"]["n_repeat_words"].alias("n_repeat_words"),
            p["l"]["n_lines"].alias("n_lines"),
        ),
    )


def ledger(text: Column) -> Column:
    """Struct of ``measured`` (see :func:`measurements`) and ``failed_rules``, one bit a rule."""

    def judge(m: Column) -> Column:
        bits = [F.when(fails(m), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
        failed = bits[0]
        for bit in bits[1:]:
            failed = failed.bitwiseOR(bit)
        return F.struct(m.alias("measured"), failed.cast("long").alias("failed_rules"))

    return let(measurements(text), judge)


def rejected(failed_rules: Column, policy: int) -> Column:
    """True where a policy rejects a document with these failed rules."""
    return failed_rules.bitwiseAND(F.lit(policy)) != 0


def ablation(judged: DataFrame, policy: int, failed_rules: str = "failed_rules") -> DataFrame:
    """What each rule of a policy does: ``rule``, ``fails``, ``rejects_alone``, ``rejected_without``.

    ``judged`` is a stored ledger. It is first counted by its distinct bit patterns, of which
    there are at most two to the number of rules, so the texts' number never matters after that.
    An empty ledger gives zeros.
    """
    patterns = judged.groupBy(F.col(failed_rules).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    hit = F.col("p").bitwiseAND(F.lit(policy))
    rules = [(name, 1 << i) for i, name in enumerate(RULES) if policy >> i & 1]

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    counts = patterns.agg(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule"),
                    total(hit.bitwiseAND(F.lit(bit)) != 0).alias("fails"),
                    total(hit == bit).alias("rejects_alone"),
                    total(hit.bitwiseAND(F.lit(policy & ~bit)) != 0).alias("rejected_without"),
                )
                for name, bit in rules
            ]
        ).alias("r")
    )
    return counts.select(F.inline("r"))
