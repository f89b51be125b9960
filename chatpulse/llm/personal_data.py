r"""Personal data in texts by weak supervision, with DataFrame functions only.

Patterns propose spans. Four labellers vote on each: its form (a checksum, a range, a number of
digits), a gazetteer (top-level domains, card issuers, dialling codes, key prefixes), the words
before it, and whether it stands apart from other letters and digits. Expectation-maximisation
estimates from all votes how far each labeller can be trusted; its verdicts train a logistic
classifier, which decides about spans. Spans whose form is certain are kept whatever it says.

Only counts of vote patterns reach the driver: at most 3^4 for each kind of span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.corpus import written

KINDS = ("email", "ip", "card", "phone", "secret")
LABELLERS = ("form", "gazetteer", "context", "apart")

LOCAL = "[A-Za-z0-9._%+-]"
#: What proposes spans. A run of characters is tried from its start or from the last match's end:
#: if it fails there it fails everywhere in the run, and long runs take no longer than short ones.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r'(?<![A-Za-z0-9])(?:(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key) ?[=:] ?"?[^\s"]{8,}+"?|(?=[A-Z]{0,19}[0-9])[A-Z0-9]{20}(?![A-Za-z0-9]))',
}
#: Phone numbers without a dialling code: an area code, then seven digits.
NATIONAL = r"(?<![0-9+] ?)(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9-])"
#: Known beginnings (endings for email) of real data.
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl|be|pt|br|mx|ca|us|au)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|255)[1-9]",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
    "secret": r'^(AKIA|ASIA|ghp_|sk-|xox|(?i:pass|secret|token|api|access))',
}
#: Words that announce a kind of data in the 40 characters before it.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|address)\b", "ip": r"(?i)\b(ip|host|server|address|from)\b",
    "card": r"(?i)\b(card|visa|credit|payment|pay|mastercard)\b", "phone": r"(?i)\b(phone|tel|call|mobile|fax|whatsapp)\b",
    "secret": r"(?i)\b(password|key|token|secret|credentials?|login|aws)\b",
}
#: Words before numbers that are no personal data.
OTHER_NUMBERS = r"(?i)\b(version|release|isbn|section|chapter|page|figure|order|item)\W*$"
SPAN = "struct<start:int,kind:int,end:int,certain:boolean,form:int,gazetteer:int,context:int,apart:int>"


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _form(kind: str, found: Column) -> Column:
    """Whether the text of a span is surely of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    count = F.char_length(digits)
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return count.between(14, 19) & F.call_function("luhn_check", F.when(count.between(14, 19), digits).otherwise("1"))
    if kind == "phone":
        return count.between(10, 15)
    return found.rlike("[0-9]") if kind == "secret" else F.lit(True)


def _spans(text: Column, kind: str, pattern: str, certain: bool) -> Column:
    """All leftmost matches of a pattern as SPANs. The texts between the matches give their places."""
    between, matches = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.transform(matches, lambda m, i: F.struct(m.alias("found"), F.get(between, i).alias("before"), F.get(between, i + 1).alias("after")))

    def add(state: Column, pair: Column) -> Column:
        found, before = pair.getField("found"), pair.getField("before")
        start = state.getField("at") + F.char_length(before)
        end, lead = start + F.char_length(found), F.right(before, F.lit(40))
        form = _form(kind, found)
        glued = lead.rlike("[A-Za-z0-9]$") | pair.getField("after").rlike("^[A-Za-z0-9]")
        span = F.struct(start, F.lit(KINDS.index(kind)), end, form & F.lit(certain), F.when(form, 1).otherwise(-1),
                        _vote(found.rlike(GAZETTEER[kind]), F.lit(kind != "secret")), _vote(lead.rlike(CONTEXT[kind]), lead.rlike(OTHER_NUMBERS)),
                        _vote(~glued, glued)).cast(SPAN)
        return F.struct(end.alias("at"), F.concat(state.getField("spans"), F.array(span)).alias("spans"))

    nothing = F.array().cast(f"array<{SPAN}>")
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda state: state.getField("spans"))


def proposed_spans(text: Column) -> Column:
    """The spans of all patterns in a text, in order; each pattern runs only where it can match."""
    digits = text.rlike("[0-9]")
    every = [
        (F.contains(text, F.lit("@")), "email", PATTERNS["email"], True), (digits, "ip", PATTERNS["ip"], True), (digits, "card", PATTERNS["card"], True),
        (F.contains(text, F.lit("+")), "phone", PATTERNS["phone"], True), (digits, "phone", NATIONAL, False), (digits, "secret", PATTERNS["secret"], False)]
    return F.sort_array(F.concat(*(F.when(possible, _spans(text, *rest)).otherwise(F.array().cast(f"array<{SPAN}>")) for possible, *rest in every)))


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of the labellers' votes and a constant for each kind; a positive sum accepts."""
    votes: tuple[float, ...]
    kinds: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        total = F.element_at(F.array(*map(F.lit, self.kinds)), span.getField("kind") + 1)
        for name, weight in zip(LABELLERS, self.votes):
            total = total + span.getField(name) * weight
        return total > 0


def reliabilities(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each pattern of votes (-1, 0, 1), the probability that its spans are personal data.

    Expectation-maximisation over the labellers' chances to vote so or so on true and on false
    spans; it starts from labellers that are right in most cases."""
    chances = np.repeat([[[0.5, 0.3, 0.2], [0.2, 0.3, 0.5]]], votes.shape[1], axis=0)  # labeller, truth, vote
    share = np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        log = np.stack([np.log(1 - share[kinds]), np.log(share[kinds])])
        for labeller in range(votes.shape[1]):
            log += np.log(chances[labeller][:, votes[:, labeller] + 1])
        truth = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        for y, weight in enumerate((counts * (1 - truth), counts * truth)):
            for labeller in range(votes.shape[1]):
                table = 1 + np.bincount(votes[:, labeller] + 1, weight, 3)
                chances[labeller, y] = table / table.sum()
        share = (1 + np.bincount(kinds, counts * truth, len(KINDS))) / (2 + np.bincount(kinds, counts, len(KINDS)))
    return truth


def fit_classifier(spans: DataFrame) -> SpanClassifier:
    """Train the classifier on all spans (one row each, a column `span`)."""
    rows = spans.groupBy("span.kind", *(f"span.{n}" for n in LABELLERS)).count().collect()
    if not rows:
        return SpanClassifier((1.0,) * len(LABELLERS), (0.0,) * len(KINDS))
    votes, kinds = np.array([[r[n] for n in LABELLERS] for r in rows]), np.array([r.kind for r in rows])
    counts = np.array([r["count"] for r in rows], float)
    truth = reliabilities(votes, kinds, counts)
    x = np.hstack([votes, np.eye(len(KINDS))[kinds]])
    weights, counts = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(30):  # Newton's method; a small penalty keeps weights finite where votes always agree
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (truth - p)) - 1e-3 * weights
        weights += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    return SpanClassifier(tuple(weights[:len(LABELLERS)].tolist()), tuple(weights[len(LABELLERS):].tolist()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`row` (all columns of the document) and `spans`: start, kind (a place in KINDS), end and whether
    the form alone made it certain.

    Places count characters from 0, the end is exclusive. A null or empty text has no spans. Each row
    is judged by its text alone, whatever its other columns hold; an empty table gives an empty result."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    found = written(docs.select(row, proposed_spans(F.coalesce(F.col("text"), F.lit(""))).alias("spans")), "personal_data")
    classifier = fit_classifier(found.select(F.explode("spans").alias("span")))
    certain = F.filter("spans", lambda s: s.getField("certain"))
    apart = lambda s: ~F.exists(certain, lambda c: (c.getField("start") < s.getField("end")) & (s.getField("start") < c.getField("end")))
    return found.select("row", F.filter("spans", lambda s: s.getField("certain") | (classifier.accepts(s) & apart(s))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.getField("kind") + 1), s.getField("start"), s.getField("end"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names it."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def add(state: Column, span: Column) -> Column:
        at, start = state.getField("at"), span.getField("start")
        new = F.array(F.substring(text, at + 1, start - at), F.element_at(names, span.getField("kind") + 1))
        return F.struct(F.greatest(at, span.getField("end")).alias("at"),
                        F.when(start >= at, F.concat(state.getField("parts"), new)).otherwise(state.getField("parts")).alias("parts"))

    rest = lambda state: F.array_join(F.concat(state.getField("parts"), F.array(F.substring(text, state.getField("at") + 1, F.char_length(text)))), "")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, rest))
