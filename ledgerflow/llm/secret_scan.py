"""Finding secrets in text by known forms and by randomness.

Known forms are assignments to a secret's usual names, access key ids and
long hexadecimal runs.  Keys without a known form are found as strings that
look random: for each long token the encoding is inferred from its characters,
and three tests ask whether they were drawn evenly and independently from that
alphabet.  Tokens for which this is refuted are ordinary text (paths, names,
numbered words).  The level of refutation is set for each length class so that
at most `DISMISSED_WRONGLY` of the dismissed tokens are expected to be random
after all.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?:(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{12,})"
HEX = r"([0-9a-f]{32,})"
TOKEN = r"([A-Za-z0-9+/_=-]{20,})"
KINDS = ("assign", "access", "hex", "random")

DISMISSED_WRONGLY = 0.05
BINS_PER_DECADE = 10
LOWEST_DECADE = 30

# Alphabets from the narrowest on; a token's encoding is the first that holds it.
ALPHABETS = {
    "0-9a-f": "0123456789abcdef",
    "0-9A-F": "0123456789ABCDEF",
    "0-9A-Z": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0-9a-z": "0123456789abcdefghijklmnopqrstuvwxyz",
    "0-9A-Za-z": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0-9A-Za-z+/_=-": "+-/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}


def _spans(text: F.Column, pattern: str, value: int, kind: int, least: int = 1) -> F.Column:
    """Matches of a pattern as structs (start, kind, end, value).

    Matches whose group `value` has fewer than `least` characters count for
    the search but not for the result.  Splitting at the pattern gives the
    text between matches, and its lengths give the positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"))
    kept = "array<struct<start:int,kind:int,end:int,value:string>>"

    def step(sofar, part):
        start = sofar.at + F.length(part.gap)
        end = start + F.coalesce(F.length(part.all), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part.value.alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part.value) >= least, F.concat(sofar.kept, F.array(span)))
                        .otherwise(sofar.kept).cast(kept).alias("kept"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(kept).alias("kept")), step, lambda s: s.kept)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(kept))


def _two_sided(z: F.Column) -> F.Column:
    """Chance of a normal deviate at least this far from 0 (logistic approximation)."""
    z = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))


def _with(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """`use(value)`, with `value` worked out once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def randomness(token: F.Column) -> F.Column:
    """Combined chance, under even and independent draws, of a token at least
    as uneven as this one; null if it lacks letters or digits.  The work grows
    with the token's length, not with its square."""
    alphabet = F.coalesce(*[F.when(token.rlike(f"^[{c}]+$"), F.lit(a)) for c, a in ALPHABETS.items()])
    letters = F.split(token, "(?<=.)(?=.)")
    zero = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("high"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("products"))

    def totals(s, x):
        return F.struct(x.alias("last"), (s.high + F.when(x >= 0, 1.0).otherwise(0.0)).alias("high"),
                        (s.turns + F.when((x >= 0) != (s.last >= 0), 1.0).otherwise(0.0)).alias("turns"),
                        (s.products + x * s.last).alias("products"))

    def judge(t):
        counts = F.transform(F.array_distinct(t.letters), lambda c: t.n - F.length(F.replace(token, c, F.lit(""))))
        equal_pairs = F.aggregate(counts, F.lit(0.0), lambda s, count: s + count * count)
        # Position of each character in the alphabet, from -0.5 to 0.5.
        places = F.transform(t.letters, lambda c: (F.instr(t.alphabet, c) - 0.5) / t.size - 0.5)
        return _with(F.struct(t.n.alias("n"), t.size.alias("size"), (t.size / t.n * equal_pairs - t.n).alias("chi"),
                              F.aggregate(places, zero, totals).alias("sums")), chances)

    def chances(t):
        n, high, low = t.n, t.sums.high, t.n - t.sums.high
        uneven = (t.chi - (t.size - 1)) / F.sqrt(2 * (t.size - 1))
        mean = 2 * high * low / n
        spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
        runs = (t.sums.turns - mean) / spread
        serial = t.sums.products * 12 / F.sqrt(n)  # an even draw has variance 1/12
        return _with(-(F.log(_two_sided(uneven)) + F.log(_two_sided(runs)) + F.log(_two_sided(serial))),
                     lambda half: F.exp(-half) * (1 + half + half * half / 2))  # Fisher's sum of three

    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    return F.when(mixed, _with(F.struct(alphabet.alias("alphabet"), F.length(alphabet).cast("double").alias("size"),
                                        F.length(token).cast("double").alias("n"), letters.alias("letters")), judge))


def _length_class(token: F.Column) -> F.Column:
    return F.floor(F.log2(F.length(token).cast("double"))).cast("int")


def _bin(chance: F.Column) -> F.Column:
    return F.least(F.floor(-F.log10(F.greatest(chance, F.lit(10.0 ** -LOWEST_DECADE))) * BINS_PER_DECADE),
                   F.lit(LOWEST_DECADE * BINS_PER_DECADE)).cast("int")


def dismissal_bins(tokens: DataFrame) -> dict[int, int]:
    """For each length class the first bin of chances at which tokens are dismissed.

    `tokens` has token and chance.  Benjamini and Hochberg's rule on counts by
    bin: a bin is dismissed if its largest chance times all tokens, over the
    tokens at or beyond it, stays within `DISMISSED_WRONGLY`.  The counts are
    a few hundred numbers for each length class.
    """
    counts = (tokens.groupBy(_length_class(F.col("token")).alias("lengths"), _bin(F.col("chance")).alias("bin"))
              .count().collect())
    first: dict[int, int] = {}
    for lengths in {r.lengths for r in counts}:
        own = sorted(((r.bin, r["count"]) for r in counts if r.lengths == lengths), reverse=True)
        total, beyond = sum(n for _, n in own), 0
        for at, n in own:
            beyond += n
            if 10.0 ** (-at / BINS_PER_DECADE) * total / beyond <= DISMISSED_WRONGLY:
                first[lengths] = at
    return first


def find_secrets(docs: DataFrame) -> DataFrame:
    """`doc` (the input row, whatever its columns) and its secrets.

    `base` holds the spans of known form and `spans` also the random tokens
    that touch none of those, both as structs (start, kind, end, value) in
    order of start and kind; `kind` counts into `KINDS`, positions are
    characters, ends exclusive.  A null text is empty and has no spans.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    tokens = rows.select(F.explode(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(1))).alias("token"))
    first = dismissal_bins(tokens.where("token rlike '[0-9]' AND token rlike '[A-Za-z]'")
                           .withColumn("chance", randomness(F.col("token"))))

    def random(token):
        dismissed = [F.when(_length_class(token) == lengths, F.lit(at)) for lengths, at in first.items()]
        return _bin(randomness(token)) < F.coalesce(*dismissed, F.lit(1 << 30))

    found = rows.select("doc", F.array_sort(F.concat(_spans(text, ASSIGN, 2, 0, 8), _spans(text, ACCESS, 1, 1),
                                                     _spans(text, HEX, 1, 2))).alias("base"),
                        _spans(text, TOKEN, 1, 3).alias("tokens"))
    added = F.filter("tokens", lambda t: t.value.rlike("[0-9]") & t.value.rlike("[A-Za-z]") & random(t.value)
                     & ~F.exists("base", lambda b: (b.start < t.end) & (t.start < b.end)))
    return found.select("doc", "base", F.when(F.size("tokens") == 0, F.col("base"))
                        .otherwise(F.array_sort(F.concat("base", added))).alias("spans"))


def written(spans: str) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 (of the known forms'
    spans as text) and spans (all, as text), one row for each row of `docs`."""
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("bigint")
    return find_secrets(docs).select("doc.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                                     count(2).alias("n_hex"), F.sha2(written("base"), 256).alias("base_sha256"),
                                     written("spans").alias("spans"))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mark`."""
    text = F.col("doc.text")
    def cut(sofar, span):
        gap = F.substring(text, sofar.at + 1, F.greatest(span.start - sofar.at, F.lit(0)))
        return F.when(span.start >= sofar.at, F.struct(span.end.alias("at"), F.concat(sofar.out, gap, F.lit(mark)).alias("out"))
                      ).otherwise(F.struct(F.greatest(span.end, sofar.at).alias("at"), sofar.out.alias("out")))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text))))
    found = find_secrets(docs).withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(text))
    return found.select(*[F.col("clean").alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
