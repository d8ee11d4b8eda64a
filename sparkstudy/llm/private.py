"""Personal data and credentials in texts, as spans.

Emails, IP addresses, payment cards and phone numbers follow from their form.
Credentials look like any other string, so several weak labelers vote on each
candidate, a long string with digits or any value that is assigned to a word of a
gazetteer: its form, the gazetteer, and the characters before it.
Expectation-maximisation estimates how reliable each labeler is from how they
agree, without any labelled text, and the classifier it trains decides on every span.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstudy.session import materialize

#: Patterns in Java's syntax. Runs are possessive, and a match starts at the start of a run or right after
#: the match before, which finds the same spans without trying every character of a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CREDENTIAL = r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]*+[0-9])[0-9A-Za-z_-]{20,}+"
KINDS = ("email", "ip", "card", "phone")
#: Words that announce a credential.
GAZETTEER = ("token", "key", "apikey", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential",
             "jeton", "clé", "passwort", "schlüssel", "clave", "contraseña")
#: Those of them that announce little else.
PASSWORDS = ("secret", "password", "passwd", "pwd", "credential", "passwort", "contraseña")
#: A word of the gazetteer with an assignment sign, and the same with the value assigned.
ASSIGNMENT = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(GAZETTEER)})[\"']?[ \t]*+[=:]++[ \t]*+[\"']?"
ASSIGNED = ASSIGNMENT + r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^\s']++(?=')|[^\s\"']*[^\s\"'.,;:!?)\]}])"
#: Numbers of labelers of generated values, long and with digits, and of those that people choose.
GENERATED, CHOSEN = 4, 3
#: Characters before a candidate that its context labelers see.
CONTEXT = 24


def with_matches(docs: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds ``name``, the leftmost non-overlapping matches of a pattern as (start, end, value)."""
    found = docs.withColumn("_m", F.regexp_extract_all("_text", F.lit(pattern), 0))
    gaps = F.when(F.size("_m") > 0, F.transform(F.split("_text", pattern, -1), F.length)).otherwise(F.array().cast("array<int>"))
    pairs = "transform(_m, (m, i) -> named_struct('m', m, 'gap', _gaps[i]))"
    folded = f"""aggregate({pairs}, named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int, value: string>>)),
        (a, x) -> named_struct('at', a.at + x.gap + length(x.m), 'spans', array_append(a.spans,
            named_struct('start', a.at + x.gap, 'end', a.at + x.gap + length(x.m), 'value', x.m))), a -> a.spans)"""
    return found.withColumn("_gaps", gaps).withColumn(name, F.expr(folded)).drop("_m", "_gaps")


def _valid(kind: str, value: Column) -> Column:
    """Whether a match is what its form promises: address parts up to 255, card and phone lengths, card check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _valid_spans(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def _named(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def _votes(text: Column, span: Column) -> Column:
    """What each labeler says about a candidate, as an array of 0 and 1; GENERATED votes or CHOSEN ones."""
    value, before = span["value"], F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))))
    form = value.rlike("^[0-9a-fA-F]{24,}$") | (value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9].*[0-9].*[0-9]"))
    announced = before.rlike(rf"(^|[^\p{{L}}])({'|'.join(GAZETTEER)})[^\p{{L}}]*$")
    assigned = before.rlike(r"[=:]\s*[\"']?$")
    mixed = F.length(F.regexp_replace(value, "[^0-9]", "")) * 4 >= F.length(value)
    # People choose short values and those without digits. Other signs than letters, the word before and a sign right before tell them from prose.
    generated = value.rlike(f"^{CREDENTIAL[CREDENTIAL.index('(?='):]}$")
    password = before.rlike(rf"(^|[^\p{{L}}])({'|'.join(PASSWORDS)})[^\p{{L}}]*$")
    chosen = (value.rlike(r"[^\p{L}]"), password, before.rlike(r"([=:]|[\"'])$"))
    numbers = lambda votes: F.array(*[v.cast("int") for v in votes])
    return F.when(generated, numbers((form, announced, assigned, mixed))).otherwise(numbers(chosen))


def _with_assigned(found: DataFrame) -> DataFrame:
    """Adds the values assigned to words of the gazetteer to the candidates, except where they overlap one."""
    found = with_matches(found, "_assigned", ASSIGNED)

    def value(s: Column) -> Column:
        skipped = F.length(F.regexp_extract(s["value"], "^" + ASSIGNMENT, 0))
        return F.struct((s["start"] + skipped).alias("start"), s["end"].alias("end"), F.substring(s["value"], skipped + 1, F.length(s["value"])).alias("value"))

    found = found.withColumn("_assigned", F.transform("_assigned", value))
    others = F.filter("_assigned", lambda a: ~F.exists("secret", lambda s: (a["start"] < s["end"]) & (s["start"] < a["end"])))
    return found.withColumn("secret", F.array_sort(F.concat("secret", others))).drop("_assigned")


def fit_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> list[float]:
    """Weights of a classifier on votes: a constant, then one for each labeler.

    ``patterns`` counts the candidates by their votes, so its size depends on the number
    of labelers only. Starts from the share of votes for a candidate; each round estimates
    how often a labeler votes for true and for false candidates, then which are true."""
    true = {p: (sum(p) + 0.5) / (len(p) + 1) for p in patterns}
    n = len(next(iter(patterns), ()))
    weights = [0.0] * (n + 1)
    for _ in range(rounds if patterns else 0):
        yes = sum(c * true[p] for p, c in patterns.items())
        no = sum(patterns.values()) - yes
        hit = [(sum(c * true[p] * p[i] for p, c in patterns.items()) + 2) / (yes + 2.5) for i in range(n)]
        slip = [(sum(c * (1 - true[p]) * p[i] for p, c in patterns.items()) + 0.5) / (no + 2.5) for i in range(n)]
        weights = [log((yes + 1) / (no + 1)) + sum(log((1 - h) / (1 - s)) for h, s in zip(hit, slip))]
        weights += [log(h / s) - log((1 - h) / (1 - s)) for h, s in zip(hit, slip)]
        true = {p: 1 / (1 + exp(-max(-30.0, min(30.0, weights[0] + sum(w * v for w, v in zip(weights[1:], p)))))) for p in patterns}
    return weights


def find_private(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, value) of every row: emails, ips, cards, phones, then secrets, each in text order.

    Positions count code points from 0, the end excluded. A null text counts as empty.
    Spans of different kinds may overlap. Without candidates no classifier is
    fitted and there are no secrets."""
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    for kind, pattern in (*zip(KINDS, (EMAIL, IP, CARD, PHONE)), ("secret", CREDENTIAL)):
        found = with_matches(found, kind, pattern)
        if kind != "secret":
            found = found.withColumn(kind, _valid_spans(kind))
    found = _with_assigned(found)
    voted = F.transform("secret", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), _votes(F.col("_text"), s).alias("votes")))
    found = materialize(found.withColumn("secret", voted).drop("_text"), "spans")
    counts = found.select(F.explode("secret.votes").alias("votes")).groupBy("votes").count().collect()
    # Generated and chosen values have labelers of their own, and so a classifier each.
    fits = [fit_reliability({tuple(r.votes): r["count"] for r in counts if len(r.votes) == n}) for n in (GENERATED, CHOSEN)]
    sums = lambda s, weights: sum((F.lit(w) * F.get(s["votes"], F.lit(i)) for i, w in enumerate(weights[1:])), F.lit(weights[0]))
    logit = lambda s: F.when(F.size(s["votes"]) == GENERATED, sums(s, fits[0])).otherwise(sums(s, fits[1]))
    found = found.withColumn("secret", F.filter("secret", lambda s: logit(s) > 0))
    return found.select("doc_id", F.concat(*[_named(k) for k in (*KINDS, "secret")]).alias("spans"))
