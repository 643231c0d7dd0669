"""Personal data in texts: patterns find candidate spans, weak labelers vote, and a classifier decides.

Four kinds of span (email, ip, card, phone) have an exact definition; a match that passes its check is
always reported. Further kinds (account and identity numbers, local telephone numbers, access tokens and other
secrets, names), and card or
telephone numbers that fail their check, are only candidates. For these

1. three labelers vote for, against, or not at all: the form of the span, a gazetteer of known values,
   and the words before it;
2. expectation maximisation over the counts of all vote patterns estimates how reliable each labeler is,
   and so how likely a span with these votes is personal data;
3. a logistic classifier learns these likelihoods from the span's kind, votes and length, and adds the
   candidates that it is sure of. A span with as many votes against it as for it is never added.

Texts are read once, by built-in expressions alone. Only the counts of vote patterns, a few hundred rows
whatever the input, reach the driver. Positions are code points, ends exclusive.

Defined cases: a null text counts as empty; every input row gives one result row, also with repeated or
null ids; kinds may overlap each other; an empty table gives an empty result.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from custvalue.config import stable

BASE_KINDS = ("email", "ip", "card", "phone")
#: Each pattern starts only where no earlier start could match, which keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "account": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+().-]|[0-9]\x20)\(?[0-9]{3,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9]|[\x20.-][0-9])",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+",
    "name": r"(?:(?:Mr|Mrs|Ms|Dr|Herr|Frau|Madame|Monsieur|Señora?)\.?\x20)?\b\p{Lu}\p{Ll}+\x20\p{Lu}\p{Ll}+",
}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TITLED = r"^(?:Mr|Mrs|Ms|Dr|Herr|Frau|Madame|Monsieur|Señora?)\b"
GIVEN_NAMES = (
    "James Mary John Anna Michael Sarah David Laura Robert Emma Peter Thomas Martin Julia Hans Klaus Sabine "
    "Pierre Marie Jean Claire Carlos Maria José Carmen Luis Lucía"
).split()
WORDS_FOR = (
    r"(?:phone|tel|call|mobile|fax|e-?mail|contact|card|visa|iban|account|ssn|social security|name is|signed"
    r"|telefon|konto|karte|téléphone|compte|carte|teléfono|cuenta|tarjeta)[^\n]{0,12}$"
)
WORDS_AGAINST = r"(?:order|invoice|version|isbn|page|item|serial|part|build|bestellung|commande|pedido)[^\n]{0,12}$"
#: What stands before a secret, and before the digests and names that look like one.
SECRETS_FOR = r"(?:token|secret|passw(?:or)?d|passphrase|api.?key|access.?key|private.?key|credentials?|bearer|authorization)[^\n]{0,12}$"
SECRETS_AGAINST = r"(?:sha-?[0-9]*|md5|commit|revision|checksum|digest|hash|etag|uuid|integrity)[^\n]{0,12}$"
SECRET_PREFIXES = r"^(?:AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-|eyJ)"

SURE = 0.9
CONTEXT_CHARS = 40
#: Stands for no character of any pattern; a text's own ones become the next character.
MARK, OTHER = "\x01", "\x02"


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: ``doc_id``, ``text_key`` and ``spans``, an array of (start, rank, kind, end, base).

    ``text_key`` is a digest of the text; with the id it tells to which text the positions belong.
    """
    found = stable(_candidates(docs, id_column, text_column))
    votes = ["kind", "form", "listed", "context", "long"]
    counts = found.where("form != 0 or listed != 0 or context != 0").groupBy(*votes, "base").count().collect()
    voted_for = F.col("form") + F.col("listed") + F.col("context") > 0
    accepted = F.col("base") | (voted_for & (_probability(counts) >= SURE))
    span = F.struct("start", "rank", "kind", "end", "base")
    return found.groupBy("row_id").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("text_key").alias("text_key"),
        F.array_sort(F.collect_list(F.when(accepted, span))).alias("spans"),
    )


def _candidates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """All matches of all patterns with their places and votes; a row without any has one with null kind."""
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), MARK, OTHER)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_column).alias("doc_id"), text.alias("text")
    )
    cut = rows.select(
        "row_id",
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        *(
            F.split(F.regexp_replace("text", pattern, f"{MARK}$0{MARK}"), MARK).alias(kind)
            for kind, pattern in PATTERNS.items()
        ),
    )
    matches = cut.select(
        "row_id",
        "doc_id",
        "text_key",
        F.explode_outer(F.concat(*(_matches(rank, kind) for rank, kind in enumerate(PATTERNS)))).alias("found"),
    ).select("row_id", "doc_id", "text_key", "found.*")
    so_far = Window.partitionBy("row_id", "kind").orderBy("at")
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
    return placed.select(
        "row_id",
        "doc_id",
        "text_key",
        "kind",
        "rank",
        (F.col("end") - F.length("match")).alias("start"),
        "end",
        F.coalesce(_is_base(), F.lit(False)).alias("base"),
        _form_vote().alias("form"),
        _list_vote().alias("listed"),
        _context_vote().alias("context"),
        (F.length("match") > 15).cast("int").alias("long"),
    )


def _matches(rank: int, kind: str) -> Column:
    """The odd elements of a marked and split text, each with the length and end of the text before it."""
    parts = F.col(kind)

    def match(at: Column) -> Column:
        before = F.get(parts, 2 * at)
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            at.alias("at"),
            F.length(before).alias("gap"),
            F.lower(F.right(before, F.lit(CONTEXT_CHARS))).alias("before"),
            F.get(parts, 2 * at + 1).alias("match"),
        )

    count = (F.size(parts) / 2).cast("int")
    return F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")), match)


def _digits() -> Column:
    return F.regexp_replace("match", "[^0-9]", "")


def _is_base() -> Column:
    """Whether a match of a base kind passes the check of its definition."""
    digits = _digits()
    return (
        F.when(F.col("kind") == "email", F.lit(True))
        .when(F.col("kind") == "ip", F.col("match").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(F.col("kind") == "card", F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
    )


def _vote(good: Column, bad: Column) -> Column:
    return F.when(good, 1).when(bad, -1).otherwise(0)


def _form_vote() -> Column:
    """Whether the span is written as values of its kind are."""
    digits = _digits()
    good = (
        F.when(F.col("kind").isin(*BASE_KINDS), F.coalesce(_is_base(), F.lit(False)))
        .when(F.col("kind") == "account", F.length(digits) >= 12)
        .when(F.col("kind") == "identity", ~digits.rlike("^(?:000|666|9)"))
        .when(F.col("kind") == "name", F.col("match").rlike(TITLED))
        .when(F.col("kind") == "secret", _looks_random(digits))
        .otherwise(F.col("match").rlike(r"^(?:\([0-9]{3}\)\x20|[0-9]{3}([.-]))[0-9]{3}[.-][0-9]{4}$"))
    )
    return _vote(good, ~good & (F.col("kind") != "name"))


def _looks_random(digits: Column) -> Column:
    """Whether letters and digits are mixed as in a generated value, without long words."""
    match = F.col("match")
    return (12 * F.length(digits) >= F.length(match)) & match.rlike("[A-Za-z]") & ~match.rlike("[a-z]{12}")


def _list_vote() -> Column:
    """Whether the span starts with a known issuer, country code, given name, key prefix or reserved address."""
    return (
        F.when(F.col("kind") == "card", _vote(_digits().rlike("^(?:4|5[1-5]|3[47]|6011)"), F.length(_digits()) < 12))
        .when(F.col("kind") == "phone", F.col("match").rlike(r"^\+(?:1|3[0-9]|4[0-9])").cast("int"))
        .when(F.col("kind") == "secret", F.col("match").rlike(SECRET_PREFIXES).cast("int"))
        .when(F.col("kind") == "ip", -F.col("match").rlike(r"^(?:0|127|255)\.").cast("int"))
        .when(F.col("kind") == "name", F.col("match").rlike(rf"\b(?:{'|'.join(GIVEN_NAMES)})\x20").cast("int"))
        .otherwise(0)
    )


def _context_vote() -> Column:
    before = F.col("before")
    return F.when(
        F.col("kind") == "secret", _vote(before.rlike(SECRETS_FOR), before.rlike(SECRETS_AGAINST))
    ).otherwise(_vote(before.rlike(WORDS_FOR), before.rlike(WORDS_AGAINST)))


def estimate(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation maximisation: how likely a span with these votes is personal data.

    ``patterns`` counts the spans for each combination of votes. Labelers are taken to be independent
    given the truth; half a made-up span for each vote and class keeps their shares off 0 and 1.
    """
    likely = {votes: min(max(0.5 + 0.2 * sum(votes), 0.05), 0.95) for votes in patterns}
    for _ in range(rounds):
        sides = []
        for share in (lambda v: likely[v], lambda v: 1 - likely[v]):
            mass = sum(n * share(v) for v, n in patterns.items())
            given = [
                {vote: (sum(n * share(v) for v, n in patterns.items() if v[k] == vote) + 0.5) / (mass + 1.5)
                 for vote in (-1, 0, 1)}
                for k in range(len(next(iter(patterns))))
            ]
            sides.append((mass + 1, given))
        for votes in patterns:
            yes, no = (
                log(mass) + sum(log(given[k][vote]) for k, vote in enumerate(votes)) for mass, given in sides
            )
            likely[votes] = 1 / (1 + exp(min(no - yes, 700)))
    return likely


def _probability(counts: list[Row]) -> Column:
    """The classifier, trained on the counted vote patterns, as an expression over a candidate's columns."""
    patterns: dict[tuple[int, ...], float] = {}
    for row in counts:
        votes = (row["form"], row["listed"], row["context"])
        patterns[votes] = patterns.get(votes, 0) + row["count"]
    likely = estimate(patterns) if patterns else {}
    kinds = list(PATTERNS)
    weights = [0.0] * (5 + len(kinds))

    def described(row: Row) -> list[float]:
        own = [float(row["kind"] == kind) for kind in kinds]
        return [1.0, row["form"], row["listed"], row["context"], row["long"], *own]

    total = sum(row["count"] for row in counts) or 1
    rows = [
        (described(row), likely[row["form"], row["listed"], row["context"]], row["count"] / total) for row in counts
    ]
    for _ in range(500):
        slope = [0.001 * w for w in weights]
        for x, target, share in rows:
            wrong = 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x, strict=True)))) - target
            slope = [s + share * wrong * v for s, v in zip(slope, x, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    value = F.lit(weights[0])
    for weight, name in zip(weights[1:5], ("form", "listed", "context", "long"), strict=True):
        value = value + weight * F.col(name)
    for weight, kind in zip(weights[5:], kinds, strict=True):
        value = value + F.when(F.col("kind") == kind, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-value))


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every personal span of the text replaced by its kind, such as ``<email>``."""
    found = (
        personal_spans(docs, id_column, text_column)
        .where("size(spans) > 0")
        .dropDuplicates(["doc_id", "text_key"])
        .select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text"), "spans")
    )
    text = docs[text_column]
    same = docs[id_column].eqNullSafe(found["of_id"]) & (F.xxhash64(F.translate(text, MARK, OTHER)) == found["of_text"])
    spans = found["spans"]
    ends = F.transform(spans, lambda span: span["end"])

    def piece(span: Column, at: Column) -> Column:
        done = F.when(at > 0, F.array_max(F.slice(ends, 1, F.greatest(at, F.lit(1))))).otherwise(0)
        kept = F.substring(text, (done + 1).cast("int"), F.greatest(span["start"] - done, F.lit(0)).cast("int"))
        return F.concat(kept, F.when(span["end"] > done, F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise(""))

    rest = F.substring(text, (F.array_max(ends) + 1).cast("int"), F.lit(2**31 - 1))
    clean = F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(F.transform(spans, piece), ""), rest))
    return docs.join(found, same, "left").select(
        *(clean.alias(name) if name == text_column else docs[name] for name in docs.columns)
    )
