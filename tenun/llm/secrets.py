"""Secrets in texts: known key formats, and any other token that is random rather than written."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: A run of these characters, long enough to test, may be a random token.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: So may a part of it, joined to words or digits.
CANDIDATE_PART = r"[A-Za-z0-9+]{20,}"
KINDS = ("assign", "access", "hex", "random")

SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"
#: Percentages of the letters a to z in written English.
LETTER_PERCENT = (
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
    6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074,
)
#: Encodings, narrowest first: what the whole token matches, its number of symbols.
ENCODINGS = (
    ("^[0-9a-f]+$", 16),
    ("^[0-9A-F]+$", 16),
    ("^[A-Z2-7]+$", 32),
    ("^[0-9a-z]+$", 36),
    ("^[0-9A-Za-z]+$", 62),
    ("", 64),  # any other token
)
#: A test rejects randomness at this many standard deviations, once in some thousand random tokens.
REJECT_AT = 3.3
#: Evidence is counted in tenths up to this much.
MOST_EVIDENCE = 100.0


def _written(mixed_case: bool) -> list[float]:
    """Log probability of each symbol in ordinary words and names."""
    total = sum(LETTER_PERCENT)
    lower, upper = (0.75, 0.13) if mixed_case else (0.88, 0.88)
    letters = [x / total for x in LETTER_PERCENT]
    shares = [0.01] * 10 + [upper * x for x in letters] + [lower * x for x in letters] + [0.01] * 2
    return [math.log(x) for x in shares]


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Array of (start, order, end, value) of all matches, in code points; the end is exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,value:string>>").alias("all"))

    def add(state: Column, piece: Column) -> Column:
        first = state["at"] + F.char_length(piece["gap"])
        end = first + F.char_length(piece["value"])
        span = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(span)).alias("all"))

    # The last gap follows the last match.
    pieces = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("value"), g.alias("gap")))
    spans = F.aggregate(pieces, start, add, lambda state: state["all"])
    spans = F.filter(spans, keep) if keep else spans
    return F.when(text.rlike(pattern), spans).otherwise(F.array())


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and keys, access key ids and long hex runs."""

    def long_value(span: Column) -> Column:
        return F.char_length(F.regexp_extract(span["value"], ASSIGN, 2)) >= 12

    return F.sort_array(
        F.concat(_spans(text, ASSIGN, "assign", long_value), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    )


def randomness(token: Column) -> Column:
    """Evidence, in nats, that ``token`` was drawn at random and not written; 0 if it fails a test of randomness.

    The encoding is the narrowest alphabet that holds the token. Under it, the
    symbols must be uniform (chi-squared), symbols of the upper and lower half
    must alternate as often as chance has it (runs), and neighbours must not
    correlate. The evidence is a likelihood ratio against ordinary words, so it
    grows with the length: exp(-evidence) bounds the chance that written text
    looks as random.
    """
    return _named(F.translate(token, "-_", "+/"), lambda plain: _named(_encoded(plain), _evidence))


def _named(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _encoded(plain: Column) -> Column:
    """Number of symbols, code of each character (0 to that number less 1) and uses of each of ``SYMBOLS``."""
    size = F.coalesce(*[F.when(plain.rlike(pattern), F.lit(n)) for pattern, n in ENCODINGS])

    def codes(size: Column) -> Column:
        # One case: letters follow digits directly. Base 32 has letters first, then 2 to 7.
        alphabet = (
            F.when(size == 32, F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
            .when(size <= 36, F.lit("0123456789abcdefghijklmnopqrstuvwxyz"))
            .otherwise(F.lit(SYMBOLS))
        )
        folded = F.when(size.isin(16, 36), F.lower(plain)).otherwise(plain)
        both = F.struct(alphabet.alias("alphabet"), folded.alias("text"))
        place = _named(both, lambda v: F.transform(F.split(v["text"], ""), lambda c: F.instr(v["alphabet"], c) - 1))
        return F.struct(size.cast("double").alias("size"), place.alias("codes"))

    uses = F.transform(
        F.array(*[F.lit(c) for c in SYMBOLS]),
        lambda c: (F.char_length(plain) - F.char_length(F.replace(plain, c, F.lit("")))).cast("double"),
    )
    return F.struct(_named(size, codes).alias("code"), uses.alias("uses"))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def _evidence(v: Column) -> Column:
    size, codes, uses = v["code"]["size"], v["code"]["codes"], v["uses"]
    length, degrees = F.size(codes).cast("double"), size - 1

    chi = _total(F.transform(uses, lambda n: n * n)) * size / length - length
    # Wilson and Hilferty's cube root makes chi-squared nearly normal.
    uniform = (F.cbrt(F.greatest(chi, F.lit(0.0)) / degrees) - (1 - 2 / (9 * degrees))) / F.sqrt(2 / (9 * degrees))

    middle, spread = degrees / 2, (size * size - 1) / 12
    centred = F.transform(codes, lambda code: code - middle)
    pairs = F.zip_with(F.slice(centred, 1, F.size(codes) - 1), F.slice(centred, 2, F.size(codes) - 1), lambda p, q: p * q)

    def neighbours(products: Column) -> Column:
        switches = F.size(F.filter(products, lambda product: product < 0))
        return F.greatest(
            F.abs(switches - (length - 1) / 2) / (F.sqrt(length - 1) / 2),
            F.abs(_total(products)) / (spread * F.sqrt(length - 1)),
        )

    one_case, mixed = (F.array(*[F.lit(x) for x in _written(m)]) for m in (False, True))
    ratio = -length * F.log(size) - _total(
        F.zip_with(uses, F.when(size < 60, one_case).otherwise(mixed), lambda n, logarithm: n * logarithm)
    )
    random = (uniform < REJECT_AT) & (_named(pairs, neighbours) < REJECT_AT)
    return F.when(random, F.greatest(ratio, F.lit(0.0))).otherwise(0.0)


def random_tokens(text: Column) -> Column:
    """Array of (start, order, end, evidence) of every token long enough to test, and of its parts between / _ and -."""
    return F.transform(
        F.array_union(_spans(text, CANDIDATE, "random"), _spans(text, CANDIDATE_PART, "random")),
        lambda s: F.struct(s["start"], s["order"], s["end"], randomness(s["value"]).alias("evidence")),
    )


def evidence_needed(docs: DataFrame, text: Column, false_share: float = 0.01) -> float:
    """Least evidence at which at most ``false_share`` of all tokens called random are written text.

    This is Benjamini and Hochberg's rule over the tokens of all ``docs``. Only
    counts per tenth of evidence are gathered. Infinite if no token passes.
    """
    counts = (
        docs.select(F.explode(random_tokens(text)).alias("token"))
        .groupBy((F.floor(F.least("token.evidence", F.lit(MOST_EVIDENCE)) * 10) / 10).alias("evidence"))
        .count()
        .toPandas()
        .sort_values("evidence", ascending=False)
    )
    called, needed = 0, math.inf
    for evidence, count in zip(counts["evidence"], counts["count"], strict=True):
        called += count
        if math.exp(-evidence) * counts["count"].sum() <= false_share * called:
            needed = float(evidence)
    return needed


def find_secrets(text: Column, evidence: float) -> Column:
    """Sorted spans (start, order, end) of all secrets; ``order`` is the place in ``KINDS``.

    Random tokens with the ``evidence`` needed are added where no known format
    covers them. Of a token and a part of it, the one with more evidence stays:
    written words take evidence away, so they are left out, and random ones add
    to it. Null and empty texts hold none.
    """
    text = F.coalesce(text, F.lit(""))

    def bare(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["order"], s["end"]))

    def strongest(tokens: Column) -> Column:
        def beaten(token: Column) -> Column:
            return F.exists(
                tokens, lambda t: (t["start"] < token["end"]) & (token["start"] < t["end"]) & (t["evidence"] > token["evidence"])
            )

        return F.filter(tokens, lambda token: ~beaten(token))

    def with_random(known: Column) -> Column:
        def new(token: Column) -> Column:
            covered = F.exists(known, lambda k: (k["start"] <= token["start"]) & (token["end"] <= k["end"]))
            return (token["evidence"] >= evidence) & ~covered

        return F.sort_array(F.concat(known, bare(_named(F.filter(random_tokens(text), new), strongest))))

    known = bare(known_secrets(text))
    return known if math.isinf(evidence) else _named(known, with_random)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or group of overlapping spans, replaced by ``mark``."""

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["text"], before, F.lit(mark))).otherwise(state["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def rest(state: Column) -> Column:
        return F.concat(state["text"], F.substring(text, state["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kinds[s["order"]], s["start"].cast("string"), s["end"].cast("string"))))
