"""Finds personal data and credentials in text.

Four kinds follow fixed formats and are found by pattern alone: e-mail addresses, IPv4
addresses, payment card numbers and phone numbers. Credentials (passwords, tokens, access keys)
have no fixed format, so they are learnt by weak supervision:

1. :func:`secret_candidates` cuts out every long run of letters and digits that could be one;
2. three labelers vote on each: a pattern of known key formats, a gazetteer of credential words
   just before it, and the assignment around it. Each says yes (1), no (0) or nothing (-1);
3. expectation-maximisation over the counts of vote patterns estimates how reliable each labeler
   is, and with that the chance that a candidate is a credential;
4. these chances train the final classifier, a naive Bayes model over features of the span and
   its surroundings, which decides.

Only Spark functions touch the texts. What reaches the driver is one count for each combination
of votes and features, at most a few thousand whatever the corpus holds.

A null text counts as empty. Columns other than the text are never read, so they may have any
name. Positions count code points, with exclusive ends.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.expressions import let

#: All kinds of spans in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# The look-behinds below only say where a match can begin, so that the search does not try
# every later character of a run again; matches stay the leftmost ones.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"
_CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+(?![@.][A-Za-z0-9])"
_KEY_FORMAT = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9-]{20,}|[0-9a-f]{16,})$"
_CREDENTIAL_WORD = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential)\W{0,6}$"
_ASSIGNED = r"[=:]\s?[\"']?$"

_SPANS = "array<struct<start:int,end:int,match:string,before:string>>"
_FOUND = "array<struct<start:int,kind_no:int,end:int,match:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its position and up to 40 characters before it, left to right.

    Splitting a text by a pattern gives the pieces between its matches, so the running sum of
    the lengths of pieces and matches gives the positions.
    """

    def place(pieces: Column, found: Column) -> Column:
        def step(acc: Column, match: Column) -> Column:
            piece = F.get(pieces, F.size(acc["spans"]))
            start = acc["at"] + F.length(piece)
            end = start + F.length(match)
            span = F.struct(start.alias("start"), end.alias("end"), match.alias("match"), F.right(piece, F.lit(40)).alias("before"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(found, first, step, lambda acc: acc["spans"])

    return let(
        F.struct(F.split(text, pattern, -1).alias("p"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m")),
        lambda s: place(s["p"], s["m"]),
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    short = F.transform(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(short, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def _is_card(match: Column) -> Column:
    d = _digits(match)
    return F.length(d).between(14, 19) & F.call_function("luhn_check", d)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _kept(text: Column, kind: str, pattern: str, valid) -> Column:
    spans = _matches(text, pattern)
    if valid is not None:
        spans = F.filter(spans, lambda s: valid(s["match"]))
    number = F.lit(KINDS.index(kind))
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), number.alias("kind_no"), s["end"].alias("end"), s["match"].alias("match")),
    )


def _where(condition: Column, spans: Column, kind: str) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(kind))


def fixed_format_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans of a text: an array of start, kind_no, end and match.

    Matches of one kind never overlap; those of different kinds may. Texts without an ``@`` or
    a digit, which cannot hold a match, skip the patterns.
    """
    text = F.coalesce(text, F.lit(""))
    numbers = F.concat(_kept(text, "ip", _IP, _is_ip), _kept(text, "card", _CARD, _is_card))
    return F.concat(
        _where(F.contains(text, F.lit("@")), _kept(text, "email", _EMAIL, None), _FOUND),
        _where(text.rlike("[0-9]"), numbers, _FOUND),
        _where(F.contains(text, F.lit("+")), _kept(text, "phone", _PHONE, _is_phone), _FOUND),
    )


def secret_candidates(text: Column) -> Column:
    """Possible credentials of a text, each with its ``votes`` and its ``features``.

    A candidate is a run of at least 12 letters, digits, ``_`` or ``-`` holding both a letter
    and a digit.
    """
    text = F.coalesce(text, F.lit(""))

    def vote(yes: Column, no: int) -> Column:
        return F.when(yes, F.lit("1")).otherwise(F.lit(str(no)))

    def describe(s: Column) -> Column:
        match, before = s["match"], s["before"]
        known, named, assigned = match.rlike(_KEY_FORMAT), before.rlike(_CREDENTIAL_WORD), before.rlike(_ASSIGNED)
        shape = (
            F.when(match.rlike("^[0-9a-f]+$"), "hex")
            .when(match.rlike("^[0-9A-Z]+$"), "capitals")
            .when(match.rlike("[_-]"), "joined")
            .otherwise("mixed")
        )
        digits = F.floor(4 * F.length(_digits(match)) / F.length(match)).cast("string")
        features = F.array(
            F.concat(F.lit("shape="), shape),
            F.concat(F.lit("digits="), digits),
            F.concat(F.lit("length="), F.least(F.lit(10), F.floor(F.length(match) / 8)).cast("string")),
            F.concat(F.lit("named="), named.cast("string")),
            F.concat(F.lit("assigned="), assigned.cast("string")),
        )
        votes = F.concat_ws(",", vote(known, 0), vote(named, -1), vote(assigned, 0))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), match.alias("match"), votes.alias("votes"), features.alias("features"))

    kind = "array<struct<start:int,end:int,match:string,votes:string,features:array<string>>>"
    return _where(text.rlike("[0-9]"), F.transform(_matches(text, _SECRET), describe), kind)


@dataclass(frozen=True)
class SecretModel:
    """Log-odds that a candidate is a credential: ``bias`` plus the weight of each feature."""

    bias: float
    weights: Mapping[str, float]

    def is_secret(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*[F.lit(x) for item in sorted(self.weights.items()) for x in item])
        score = F.aggregate(features, F.lit(self.bias), lambda a, f: a + F.coalesce(F.try_element_at(table, f), F.lit(0.0)))
        return score > 0


def labeler_reliability(patterns: Mapping[tuple[int, ...], float], prior: float = 0.5, passes: int = 50):
    """Expectation-maximisation over vote patterns (Dawid and Skene's model with two classes).

    ``patterns`` maps votes to their count. Returns the chance of class 1 for every pattern, the
    share of class 1, and for each labeler and class the chance of each vote. It starts from
    labelers that seldom say yes without cause but often miss. Pseudo-counts keep a labeler from becoming
    certain, so a corpus in which all candidates are credentials still gives a result.
    """
    labelers = len(next(iter(patterns), ()))
    start = {1: {1: 0.6, 0: 0.25, -1: 0.15}, 0: {1: 0.02, 0: 0.68, -1: 0.3}}
    chance = [{c: dict(start[c]) for c in (0, 1)} for _ in range(labelers)]
    posterior: dict[tuple[int, ...], float] = {}
    total = sum(patterns.values())
    weight = 1 + total / 5
    for _ in range(passes):
        for votes in patterns:
            odds = [p * math.prod(chance[i][c][v] for i, v in enumerate(votes)) for c, p in ((0, 1 - prior), (1, prior))]
            posterior[votes] = odds[1] / sum(odds)
        share = sum(n * posterior[v] for v, n in patterns.items())
        prior = (share + weight) / (total + 2 * weight)
        for i in range(labelers):
            for c in (0, 1):
                seen = {v: weight * start[c][v] for v in (1, 0, -1)}
                for votes, n in patterns.items():
                    seen[votes[i]] += n * (posterior[votes] if c else 1 - posterior[votes])
                chance[i][c] = {v: x / sum(seen.values()) for v, x in seen.items()}
    return posterior, prior, chance


def train_secret_model(documents: DataFrame, text_col: str = "text") -> SecretModel:
    """The credential classifier learnt from all candidates of these documents.

    Without candidates the model has no weights and finds nothing.
    """
    counted = (
        documents.select(F.explode(secret_candidates(F.col(text_col))).alias("c"))
        .groupBy("c.votes", "c.features")
        .count()
        .collect()
    )
    if not counted:
        return SecretModel(0.0, {})
    patterns: dict[tuple[int, ...], float] = defaultdict(float)
    for r in counted:
        patterns[tuple(map(int, r["votes"].split(",")))] += r["count"]
    posterior, share, _ = labeler_reliability(patterns)

    seen = defaultdict(lambda: [1.0, 1.0])
    mass = [2.0, 2.0]
    for r in counted:
        p = posterior[tuple(map(int, r["votes"].split(",")))]
        for c, weight in ((0, 1 - p), (1, p)):
            mass[c] += r["count"] * weight
            for f in r["features"]:
                seen[f][c] += r["count"] * weight
    weights = {f: math.log(n[1] / mass[1]) - math.log(n[0] / mass[0]) for f, n in seen.items()}
    return SecretModel(math.log(share / (1 - share)), weights)


def find_spans(text: Column, model: SecretModel) -> Column:
    """All spans of a text by start, then kind: an array of start, kind_no, end and match."""
    secrets = F.transform(
        F.filter(secret_candidates(text), lambda c: model.is_secret(c["features"])),
        lambda c: F.struct(
            c["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind_no"), c["end"].alias("end"), c["match"].alias("match")
        ),
    )
    return F.sort_array(F.concat(fixed_format_spans(text), secrets))


def kind_name(kind_no: Column) -> Column:
    return F.get(F.array(*map(F.lit, KINDS)), kind_no)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets.

    Where spans overlap, the first one names the replacement and the union of both goes.
    """
    text = F.coalesce(text, F.lit(""))

    def cut(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        fresh = F.concat(acc["done"], F.array(gap, F.concat(F.lit("["), kind_name(s["kind_no"]), F.lit("]"))))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], fresh).otherwise(acc["done"]).alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["done"], ""), F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, finish))
