"""Finding personal data: e-mail addresses, IP addresses, card numbers and telephone numbers.

Well-formed spans are found by fixed rules and always reported. Looser forms ("jane at example dot org",
a number without its country code) are only candidates. Labelers vote on every span: its written form,
lists of known prefixes and endings, the words before it, and the characters it touches. Expectation-
maximisation estimates from all votes of the corpus how far each labeler can be trusted and how likely
every span is real. With those likelihoods as labels, a classifier learns from the look of a span alone,
and decides on the looser ones.

Everything that touches texts is a DataFrame expression. Only counts of equal votes and features, whose
number does not depend on the corpus, reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.tables import keep

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds let long runs of one character class fail in linear time.
_LOCAL, _HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
WELL_FORMED = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSER = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++(?: at | ?\(at\) ?| ?\[at\] ?){_HOST}++(?:(?: dot | ?\(dot\) ?| ?\[dot\] ?|\.){_HOST}++)++",
    "ip": r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:.])",
    "card": r"(?<![0-9])[0-9]{4}([._/]|  )[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z+)./-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9A-Za-z/-])",
}

# Common top-level domains.
DOMAINS = ("com org net edu gov mil int info biz io co ai app dev eu uk de fr es it nl be ch at pl pt se no dk fi ie "
           "cz gr hu ro ru ua tr il in cn jp kr au nz ca us mx br ar cl za").split()
# First digits of issued card numbers.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[0-9]|6[0-9])"
# Country calling codes by their first two digits, and the one-digit codes 1 and 7.
CALLING_CODES = r"^(?:1|7|2[0-79]|3[0-9]|4[0-9]|5[0-9]|6[0-9]|8[0-24-8]|9[0-689])"
# First parts of address blocks that name no public host.
RESERVED = r"^(?:0|10|127|22[4-9]|23[0-9]|24[0-9]|25[0-5])\."

# Words that announce a span of a kind, and words that announce another sort of number.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|ipv4|ipv6|host|server|address|client|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|telefon|teléfono|téléphone)\b",
}
OTHER_NUMBERS = r"(?i)\b(?:version|isbn|issn|order|invoice|serial|part|section|figure|ticket|build|release|doi|token)\b"

LABELERS = ("by_form", "by_list", "by_context", "by_neighbour")
FEATURES = ("digits", "marks", "before", "after")
ABSTAIN = -1
_MARK, _OTHER_MARK = "\x01", "\x02"


def _vote(yes: Column, no: Column) -> Column:
    """1 for personal data, 0 against it, else an abstention."""
    return F.when(yes, 1).when(no, 0).otherwise(ABSTAIN)


def _matches(pieces: str, kind: str | None) -> Column:
    """The matches between the marks that a text was split at, each with the characters between it and the
    match before."""
    piece = lambda i: F.get(F.col(pieces), i)
    match = lambda i: F.struct(
        F.lit(kind).alias("rule"), i.alias("place"), F.char_length(piece(2 * i)).alias("gap"),
        piece(2 * i + 1).alias("found"), F.substring(piece(2 * i), -40, 40).alias("lead"),
        F.substring(piece(2 * i + 2), 1, 1).alias("next"),
    )
    return F.when(F.size(pieces) > 1, F.transform(F.sequence(F.lit(0), F.floor(F.size(pieces) / 2).cast("int") - 1), match))


def find_spans(docs: DataFrame) -> DataFrame:
    """All well-formed and looser spans with their code points: row, doc_id, kind, start, end, found, lead,
    next, well_formed, candidate (looser). Rows without a kind stand for documents without spans."""
    text = F.translate(F.coalesce("text", F.lit("")), _MARK, _OTHER_MARK)
    rules = {**WELL_FORMED, None: "|".join(f"(?:{p})" for p in _numbered(LOOSER.values()))}
    pieces = {kind: f"pieces_{i}" for i, kind in enumerate(rules)}
    split = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *(F.split(F.regexp_replace(text, rule, f"{_MARK}$0{_MARK}"), _MARK, -1).alias(pieces[kind])
          for kind, rule in rules.items()),
    )
    none = F.array().cast("array<struct<rule string, place int, gap int, found string, lead string, next string>>")
    matches = F.concat(*(F.coalesce(_matches(pieces[kind], kind), none) for kind in rules))
    rows = split.select("row", "doc_id", F.explode_outer(matches).alias("m")).select("row", "doc_id", "m.*")
    # Every document's matches meet in one task, for both windows here and for the final grouping.
    rows = rows.repartition("row")
    length = F.char_length("found")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "rule").orderBy("place"))
    kind = F.coalesce("rule", reduce(lambda other, k: F.when(F.col("found").rlike(f"^(?:{LOOSER[k]})$"), k).otherwise(other),
                                     KINDS, F.lit(None)))
    spans = rows.select("row", "doc_id", "rule", kind.alias("kind"), (end - length).alias("start"), end.alias("end"),
                        "found", "lead", "next")
    spans = spans.withColumn("well_formed", F.col("rule").isNotNull() & _holds("found", "kind"))
    # A looser span that touches a well-formed one is part of it and counts for nothing.
    sure = F.col("well_formed")
    upto = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    since = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    clear = F.coalesce(F.max(F.when(sure, F.col("end"))).over(upto) <= F.col("start"), F.lit(True)) & F.coalesce(
        F.min(F.when(sure, F.col("start"))).over(since) >= F.col("end"), F.lit(True))
    return spans.withColumn("kind", F.when(F.col("rule").isNotNull() | clear, F.col("kind"))).withColumn(
        "candidate", F.col("rule").isNull() & F.col("kind").isNotNull()).drop("rule")


def _numbered(patterns) -> list[str]:
    """Patterns whose back-references still hold once the patterns stand side by side."""
    out, groups = [], 0
    for pattern in patterns:
        own = pattern.replace("\\(", "").replace("(?", "").count("(")
        out.append(pattern.replace("\\1", f"\\{groups + 1}"))
        groups += own
    return out


def _holds(found: str, kind: str) -> Column:
    """Whether a span keeps the rule on its digits: address parts up to 255, card numbers of 13 to 19
    digits with a right check digit, telephone numbers of 9 to 15 digits."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    count = F.length(digits)
    parts = F.forall(F.split(found, r"\."), lambda p: F.ltrim(p, F.lit("0")).rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(F.col(kind) == "email", True).when(F.col(kind) == "ip", parts)
        .when(F.col(kind) == "card", count.between(13, 19) & F.call_function("luhn_check", digits))
        .when(F.col(kind) == "phone", count.between(9, 15)).otherwise(False)
    )


def _with_votes(spans: DataFrame) -> DataFrame:
    """Add a vote of every labeler and the features of every span, all from a few possible values."""
    found, kind, sure = F.col("found"), F.col("kind"), F.col("well_formed")
    digits = F.regexp_replace("found", "[^0-9]", "")
    ending = F.lower(F.regexp_extract("found", r"([A-Za-z]*)$", 1))
    listed = (
        F.when(kind == "email", _vote(ending.isin(DOMAINS), F.length(ending) < 2))
        .when(kind == "ip", _vote(~found.rlike(RESERVED), found.rlike(RESERVED)))
        .when(kind == "card", _vote(digits.rlike(ISSUERS) & F.call_function("luhn_check", digits), ~F.call_function("luhn_check", digits)))
        .otherwise(_vote(digits.rlike(CALLING_CODES), ~digits.rlike(CALLING_CODES)))
    )
    cue = reduce(lambda other, k: F.when(kind == k, F.col("lead").rlike(CUES[k])).otherwise(other), KINDS, F.lit(False))
    last = F.substring("lead", -1, 1)
    letter = r"^[\p{L}\p{N}_]$"
    look = lambda c: F.when(c == "", 0).when(c.rlike(r"^\s$"), 1).when(c.rlike(letter), 2).otherwise(3)
    marks = reduce(lambda total, m: total + F.when(found.contains(m[1]), 2 ** m[0]).otherwise(0), enumerate(" .-("), F.lit(0))
    return spans.select(
        "*", _vote(sure, ~sure & ~F.col("candidate")).alias("by_form"), listed.alias("by_list"),
        _vote(cue, F.col("lead").rlike(OTHER_NUMBERS)).alias("by_context"),
        _vote(F.lit(False), last.rlike(letter) | F.col("next").rlike(letter)).alias("by_neighbour"),
        F.least(F.length(digits), F.lit(20)).alias("digits"), marks.alias("marks"), look(last).alias("before"),
        look(F.col("next")).alias("after"),
    )


def estimate(votes: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """How likely the spans behind each (kind, votes, count) are real, by expectation-maximisation.

    Labelers err independently given the truth, and an abstention says nothing. Each starts as somewhat
    better than chance, which also keeps the two classes from changing places.
    """
    real = [(1 + sum(v == 1 for v in vs)) / (2 + sum(v != ABSTAIN for v in vs)) for _, vs, _ in votes]
    for _ in range(rounds):
        share = defaultdict(lambda: [1.0, 1.0])
        # trust[labeler][truth][vote]: how often a labeler votes so on spans that are not real or are.
        trust = defaultdict(lambda: [[3.0, 1.0], [1.0, 3.0]])
        for p, (kind, vs, n) in zip(real, votes):
            for truth, weight in ((0, n * (1 - p)), (1, n * p)):
                share[kind][truth] += weight
                for labeler, vote in enumerate(vs):
                    if vote != ABSTAIN:
                        trust[labeler][truth][vote] += weight
        for i, (kind, vs, _) in enumerate(votes):
            odds = log(share[kind][1] / share[kind][0])
            for labeler, vote in enumerate(vs):
                if vote != ABSTAIN:
                    no, yes = trust[labeler]
                    odds += log(yes[vote] / sum(yes) * sum(no) / no[vote])
            real[i] = 1 / (1 + exp(-max(-500.0, min(500.0, odds))))
    return real


def span_weights(rows: list[tuple[str, tuple[int, ...], int, float]]) -> dict[str, float]:
    """Naive Bayes from (kind, features, count, likelihood of being real): the log odds of every kind and
    of every feature value within it."""
    seen = defaultdict(lambda: [0.0, 0.0])
    for kind, features, n, p in rows:
        for key in ((kind,), *((kind, i, v) for i, v in enumerate(features))):
            seen[key][0] += n * (1 - p)
            seen[key][1] += n * p
    weights = {}
    for (kind, *feature), (no, yes) in seen.items():
        # One more span of each value, as likely real as its kind: rare values say little.
        all_no, all_yes = seen[kind,]
        share = (all_yes + 0.5) / (all_no + all_yes + 1)
        prior = log(share / (1 - share))
        weights[" ".join(map(str, (kind, *feature)))] = (
            log((yes + share) / (no + 1 - share)) - prior if feature else prior)
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document: doc_id and ``spans``, an array of kind, start, end (code points,
    end exclusive), found (the text there) and well_formed, ordered by kind as in ``KINDS`` and start.

    Well-formed spans are reported whatever the classifier thinks; looser ones only if it takes them for
    real and they touch no well-formed one. A null or empty text has no spans. Repeated rows and rows
    without a doc_id each give a row; an empty table gives none.
    """
    spans = keep(_with_votes(find_spans(docs)))
    groups = spans.where("kind is not null").groupBy("kind", *LABELERS, *FEATURES).count().collect()
    votes = defaultdict(int)
    for g in groups:
        votes[g.kind, tuple(g[v] for v in LABELERS)] += g["count"]
    real = dict(zip(votes, estimate([(*key, n) for key, n in votes.items()])))
    weights = span_weights([(g.kind, tuple(g[f] for f in FEATURES), g["count"], real[g.kind, tuple(g[v] for v in LABELERS)])
                            for g in groups])
    table = F.create_map(*(F.lit(x) for item in (weights or {"": 0.0}).items() for x in item))
    weight = lambda *key: F.coalesce(F.try_element_at(table, F.concat_ws(" ", *key)), F.lit(0.0))
    score = weight("kind") + sum(weight("kind", F.lit(str(i)), F.col(f).cast("string")) for i, f in enumerate(FEATURES))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", "kind", "found", "well_formed")
    chosen = F.collect_list(F.when(F.col("well_formed") | F.col("candidate") & (score > 0), span))
    return spans.groupBy("row", "doc_id").agg(F.array_sort(chosen).alias("spans")).select(
        "doc_id", F.transform("spans", lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "found", "well_formed")))).alias("spans"))
