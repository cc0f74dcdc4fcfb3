"""Personal data and secrets in texts, with DataFrame functions only.

Emails, IP addresses, card numbers and phone numbers follow fixed rules.  Beyond them, long digit chains and long mixed
tokens are candidates on which simple labelers vote: by shape, by a gazetteer of words that introduce such values, and by
context.  Expectation-maximisation estimates from the votes alone how reliable each labeler is and how likely each candidate is
personal; a naive Bayes classifier over the candidates' own features learns from those probabilities and decides.

Short digit chains and tokens, account numbers in the international form, phone numbers without a country code, numbers of
identity papers and long IP addresses are candidates too if their shape or the words
before them speak for it and no more speaks against it.  They are far more common, so they have a model of their own.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("number", "secret")

# Separators and dots inside a value are replaced by marks of the same length, so the patterns need no repeated groups,
# on which Java's matcher would recurse once for each repetition.
_SEP, _DOT = "\x01", "\x02"
EMAIL = rf"(?:\G|(?<![A-Za-z0-9._%+\-{_DOT}]))[A-Za-z0-9._%+\-{_DOT}]++@[A-Za-z0-9-]++{_DOT}[A-Za-z0-9{_DOT}-]++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
DIGITS = rf"[0-9][0-9{_SEP}]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{24,}+"
SHORT_SECRET = SECRET.replace("{24,}+", "{8,}+")
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?(?![A-Za-z0-9])"
# Phone numbers without a country code and social security numbers.
LOCAL_NUMBER = (r"(?<![A-Za-z0-9.+-])(?:(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[1-9][0-9]{1,3}[\x20/-][0-9]{5,8})"
                r"(?![A-Za-z0-9-])")
LONG_IP = r"(?<![A-Za-z0-9:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![A-Za-z0-9:])"
DOCUMENT_NUMBER = r"(?<![A-Za-z0-9])(?:[A-Z]{1,2}[0-9]{6,8}|[0-9]{9})(?![A-Za-z0-9])"
ACCESS_KEY = "(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20}"

# Words that introduce secrets and account numbers.
SECRET_WORDS = ("token", "key", "apikey", "secret", "password", "passwd", "pwd", "bearer", "credential", "auth")
NUMBER_WORDS = ("card", "visa", "mastercard", "account", "iban", "credit", "debit", "konto", "karte", "carte", "compte", "tarjeta", "cuenta")
DOCUMENT_WORDS = ("passport", "reisepass", "passeport", "pasaporte", "licence", "license", "ausweis", "ssn")

# What may stand between such a word and its value.
_BETWEEN = r"(?:[^A-Za-z0-9]{1,4}(?:number|numero|nummer|num|no|nr|id|code|is|ist|es|est)(?![A-Za-z])){0,2}[^A-Za-z0-9]{0,4}"


def _introduced(words: tuple[str, ...]) -> str:
    return rf"(?i)(?<![A-Za-z])({'|'.join(words)})(?:number|nummer|nr|no|s)?(?![A-Za-z]){_BETWEEN}"


_SPANS = "array<struct<start: int, end: int, value: string, before: string>>"
_VOTES = ("shape", "gazetteer", "context")
_FEATURES = ("kind", "size", "word", "mark", "mix")
_SHORT = {"short number": "number", "iban": "number", "short secret": "secret", "local number": "number", "long ip": "number", "document": "number"}
_INTRODUCED_BY = {"short secret": SECRET_WORDS, "document": DOCUMENT_WORDS}


def _matches(text: Column, pattern: str) -> Column:
    """All matches as structs (start, end, value, before), in code points; ``before`` is the end of the text before the match."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast(_SPANS)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value"), F.right(pair["piece"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.when(pair["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)
    doubled = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: backwards.substr(i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _passes_iban(value: Column) -> Column:
    """Whether the check digits of an international account number are right: modulo 97, with letters as 10 to 35."""
    plain = F.regexp_replace(value, "[^A-Z0-9]", "")
    moved = F.concat(plain.substr(F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.ascii(moved.substr(i, F.lit(1))))
    return F.aggregate(codes, F.lit(0), lambda rest, c: F.when(c < 65, rest * 10 + c - 48).otherwise(rest * 100 + c - 55) % 97) == 1


def _fixed_spans(text: Column) -> dict[str, Column]:
    """Matches of each kind, under ``number`` the digit chains of card length that are no card, and the shorter and longer values."""
    plain = F.translate(text, _SEP + _DOT, "??")
    dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    joined = F.regexp_replace(plain, r"(?<=[0-9])[\x20-](?=[0-9])", _SEP)
    runs = _matches(joined, DIGITS)
    chains = F.filter(runs, lambda s: F.length(_digits(s["value"])).between(13, 19))
    found = {
        "email": _matches(dotted, EMAIL),
        "ip": F.filter(_matches(plain, IP), lambda s: s["value"].rlike(IP_PARTS)),
        "card": F.filter(chains, lambda s: _passes_luhn(_digits(s["value"]))),
        "phone": F.filter(_matches(plain, PHONE), lambda s: F.length(_digits(s["value"])).between(9, 15)),
        "number": F.filter(chains, lambda s: ~_passes_luhn(_digits(s["value"]))),
        "secret": _matches(plain, SECRET),
        "short number": F.filter(runs, lambda s: F.length(_digits(s["value"])).between(8, 12) | F.length(_digits(s["value"])).between(20, 34)),
        "iban": _matches(plain, IBAN),
        "short secret": F.filter(_matches(plain, SHORT_SECRET), lambda s: F.length(s["value"]) < 24),
        # After a country code the whole is a phone number by the fixed rule.
        "local number": F.filter(_matches(plain, LOCAL_NUMBER), lambda s: ~s["before"].rlike(r"\+[0-9\x20().-]*$")),
        "long ip": F.filter(_matches(plain, LONG_IP), lambda s: s["value"].rlike("[0-9]")),
        "document": _matches(plain, DOCUMENT_NUMBER),
    }
    # A quick test that every text with such a value passes; most texts end there.
    long_chain = text.rlike(r"[0-9][0-9\x20-]{11,}[0-9]")
    worth = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), "card": long_chain, "phone": text.contains("+"),
             "number": long_chain, "secret": text.rlike(r"[A-Za-z0-9_/+-]{24}"),
             "short number": text.rlike(_introduced(NUMBER_WORDS) + "[0-9]"), "iban": text.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}"),
             "short secret": text.rlike(_introduced(SECRET_WORDS) + "[A-Za-z0-9_/+-]{8}") | text.rlike(rf"(?<![A-Za-z0-9]){ACCESS_KEY}(?![A-Za-z0-9])"),
             "local number": text.rlike(r"[0-9]{3}[.-][0-9]{4}|[0-9]-[0-9]{2}-[0-9]{4}|0[1-9][0-9]{1,3}[\x20/-][0-9]{5}"), "long ip": text.rlike("[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]"),
             "document": text.rlike(_introduced(DOCUMENT_WORDS) + "[A-Z0-9]{6}")}
    return {kind: F.when(worth[kind], spans).otherwise(F.array().cast(_SPANS)) for kind, spans in found.items()}


def _candidate(kind: str, span: Column) -> Column:
    """A candidate span with its labelers' votes (1: personal, -1: not, 0: no opinion) and its features."""
    word = F.lower(F.regexp_extract(span["before"], r"([A-Za-z]+)[^A-Za-z0-9]*$", 1))
    mark = F.regexp_extract(span["before"], r"([=:\"'#(])\x20?$", 1)
    known = SECRET_WORDS if kind == "secret" else NUMBER_WORDS
    letters = F.length(F.regexp_replace(span["value"], "[^A-Za-z]", ""))
    share = F.floor(letters * 4 / (span["end"] - span["start"])).cast("string")
    if kind == "secret":
        shape = F.when(span["value"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), 1).when(span["value"].rlike("[-/_]{2}|^[a-z]+[0-9]{1,4}$"), -1).otherwise(0)
    else:
        digits = _digits(span["value"])
        shape = F.when(digits.rlike("^[3-6]") & F.length(digits).between(15, 16), 1).when(digits.rlike(r"^(.)\1+$"), -1).otherwise(0)
    context = F.when(mark.isin("=", ":", '"', "'"), 1).when(span["before"].rlike(r"[0-9][\x20,;|]+$"), -1).otherwise(0)
    return F.struct(
        F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        shape.alias("shape"), F.when(word.isin(*known), 1).otherwise(0).alias("gazetteer"), context.alias("context"),
        F.least(F.floor((span["end"] - span["start"]) / 4), F.lit(16)).cast("string").alias("size"),
        F.when(word.isin(*SECRET_WORDS, *NUMBER_WORDS), word).otherwise("").alias("word"), mark.alias("mark"), share.alias("mix"))


def _short_candidate(source: str, span: Column) -> Column:
    """As :func:`_candidate`, for the values in ``_SHORT``."""
    kind = _SHORT[source]
    word = F.lower(F.regexp_extract(span["before"], _introduced(_INTRODUCED_BY.get(source, NUMBER_WORDS)) + "$", 1))
    mark = F.regexp_extract(span["before"], r"([=:\"'#(])\x20?$", 1)
    letters = F.length(F.regexp_replace(span["value"], "[^A-Za-z]", ""))
    if source == "iban":
        shape = F.when(_passes_iban(span["value"]), 1).otherwise(-1)
    elif kind == "secret":
        shape = F.when(span["value"].rlike(f"^{ACCESS_KEY}$"), 1).when(span["value"].rlike("[-/_]{2}|^[A-Za-z]+[-_/]?[0-9]{1,4}$"), -1).otherwise(0)
    elif source in ("local number", "long ip"):
        shape = F.when(_digits(span["value"]).rlike(r"^(.)\1+$"), -1).otherwise(1)
    else:
        shape = F.when(_digits(span["value"]).rlike(r"^(.)\1+$|^(19|20)[0-9]{2}(0[1-9]|1[0-2])([0-2][0-9]|3[01])$"), -1).otherwise(0)
    context = F.when(mark.isin("=", ":", '"', "'"), 1).when(span["before"].rlike(r"[0-9][\x20,;|]+$"), -1).otherwise(0)
    return F.struct(
        F.lit(source).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        shape.alias("shape"), F.when(word != "", 1).otherwise(0).alias("gazetteer"), context.alias("context"),
        F.least(F.floor((span["end"] - span["start"]) / 4), F.lit(16)).cast("string").alias("size"),
        word.alias("word"), mark.alias("mark"), F.floor(letters * 4 / (span["end"] - span["start"])).cast("string").alias("mix"))


def _named(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _annotated(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_fixed`` (spans by fixed rules) and ``_candidates``; both empty where no digit or @ occurs."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = _fixed_spans(whole)
    span_type = "array<struct<kind: string, start: int, end: int>>"
    fixed = F.concat(*(F.transform(found[k], functools.partial(_named, k)) for k in KINDS))
    short = F.concat(*(F.transform(found[k], functools.partial(_short_candidate, k)) for k in _SHORT))
    extra = F.concat(*(F.transform(found[k], functools.partial(_candidate, k)) for k in EXTRA_KINDS),
                     F.filter(short, lambda c: (c["shape"] > 0) | ((c["gazetteer"] > 0) & (c["shape"] + c["context"] >= 0))))
    worth = whole.rlike("[0-9@]")
    return docs.withColumns({"_fixed": F.when(worth, fixed).otherwise(F.array().cast(span_type)), "_candidates": F.when(worth, extra)})


@dataclass
class SpanModel:
    """Labeler reliabilities (share of right votes) and the classifier's log-odds by feature value; ``short`` judges short values."""

    reliability: dict[str, float]
    prior: float
    weights: dict[str, float]
    short: SpanModel | None = None

    def score(self, candidate: Column) -> Column:
        """Log-odds that a candidate is personal."""
        if self.short:
            return F.when(candidate["kind"].isin(*_SHORT), self.short.score(candidate)).otherwise(SpanModel(self.reliability, self.prior, self.weights).score(candidate))
        if not self.weights:
            return F.lit(self.prior)
        table = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair))
        return sum((F.coalesce(F.try_element_at(table, F.concat(F.lit(f"{f}="), candidate[f])), F.lit(0.0)) for f in _FEATURES), F.lit(self.prior))


def fit_span_model(docs: DataFrame, text: str = "text", rounds: int = 50) -> SpanModel:
    """Estimate labeler reliabilities by expectation-maximisation and train the classifier, over all documents' candidates.

    Candidates are counted by votes and features before anything leaves the tasks, so the driver sees one row for each
    combination, of which there is a fixed number.  Without candidates the model adds nothing.
    """
    rows = _annotated(docs.select(text), text).select(F.explode("_candidates").alias("c")).groupBy(
        *(F.col("c")[x].alias(x) for x in (*_VOTES, *_FEATURES))).agg(F.count("*").alias("n")).collect()
    rows = sorted(rows, key=str)
    model = _fit([r for r in rows if r.kind not in _SHORT], rounds)
    model.short = _fit([r for r in rows if r.kind in _SHORT], rounds)
    return model


def _fit(rows: list, rounds: int) -> SpanModel:
    if not rows:
        return SpanModel({}, -10.0, {})
    right, share = dict.fromkeys(_VOTES, 0.8), 0.5
    chance = [0.5] * len(rows)
    for _ in range(rounds):
        for i, row in enumerate(rows):
            odds = math.log(share / (1 - share)) + sum(row[v] * math.log(right[v] / (1 - right[v])) for v in _VOTES)
            chance[i] = 1 / (1 + math.exp(-odds))
        total = sum(r.n for r in rows)
        share = min(0.99, max(0.01, (sum(r.n * p for r, p in zip(rows, chance)) + 1) / (total + 2)))
        for v in _VOTES:  # smoothed by ten votes at the starting reliability, never worse than a coin
            cast = sum(r.n for r in rows if r[v])
            good = sum(r.n * (p if r[v] > 0 else 1 - p) for r, p in zip(rows, chance) if r[v])
            right[v] = min(0.99, max(0.5, (good + 8) / (cast + 10)))
    yes = sum(r.n * p for r, p in zip(rows, chance))
    no = sum(r.n for r in rows) - yes
    counts: dict[str, list[float]] = {}
    for row, p in zip(rows, chance):
        for f in _FEATURES:
            entry = counts.setdefault(f"{f}={row[f]}", [0.0, 0.0])
            entry[0] += row.n * p
            entry[1] += row.n * (1 - p)
    weights = {k: math.log((a + 1) / (yes + 2)) - math.log((b + 1) / (no + 2)) for k, (a, b) in counts.items()}
    return SpanModel(right, math.log((yes + 1) / (no + 1)), weights)


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with ``fixed_spans`` and ``added_spans``, arrays of (kind, start, end) in code points, end exclusive.

    Fixed spans are the leftmost matches without overlap of each kind (email, ip, card, phone) that pass its check, ordered by
    kind and start; added ones are candidates (number, secret) that the model takes for personal.  Null texts count as empty and
    have neither.  Input columns named like the results are replaced.
    """
    def kind(name: Column) -> Column:
        return F.when(name.isin(*(k for k, v in _SHORT.items() if v == "number")), "number").when(name == "short secret", "secret").otherwise(name)

    plain = F.transform(F.filter("_candidates", lambda c: model.score(c) > 0), lambda c: F.struct(kind(c["kind"]).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    added = F.coalesce(plain, F.array().cast("array<struct<kind: string, start: int, end: int>>"))
    return _annotated(docs, text).withColumn("fixed_spans", F.col("_fixed")).withColumn("added_spans", added).drop("_fixed", "_candidates")


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; all rows and columns stay.

    Of overlapping spans the one that starts first names the replacement.  ``n_chars``, if there is such a column, is counted
    again.  A null text stays null.
    """
    names = docs.columns
    held = find_personal_data(docs.select(F.struct(*names).alias("_row"), F.col(text).alias("_text")), model, "_text")
    order = F.array_sort(F.transform(F.concat("fixed_spans", "added_spans"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(state: Column, span: Column) -> Column:
        gap = F.col("_text").substr(state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(gap, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], mark).alias("out"))

    clean = F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda state: F.concat(state["out"], F.col("_text").substr(state["at"] + 1, F.length("_text"))))
    columns = {c: F.col("_row")[c] for c in names} | {text: F.when(F.size(order) > 0, clean).otherwise(F.col("_text"))}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(columns[text]).cast(docs.schema["n_chars"].dataType)
    return held.select(*(columns[c].alias(c) for c in names))
