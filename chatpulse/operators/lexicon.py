"""The scoring lexicon: a table of `token, kind, weight` and the rules it must follow."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TERM, MODIFIER, NEGATOR = "term", "modifier", "negator"
KINDS = (TERM, MODIFIER, NEGATOR)

# Largest lexicon inlined into the scoring expression. A lexicon is a hand-kept word list, so
# this is far above any real one; larger tables are scored with a join instead.
INLINE_LIMIT = 20_000
# Largest lexicon that a Python scorer holds in each worker (about 200 MB).
UDF_LIMIT = 1_000_000


class LexiconError(ValueError):
    """Raised when a lexicon breaks its rules and the caller asked for strict checking."""


def lexicon_problems(lexicon: DataFrame) -> DataFrame:
    """One row per (lexicon row, broken rule): token, kind, weight, problem.

    Rules: kind is exactly term, modifier or negator (bad_kind); the token is lower case
    (not_lower_case); no other row has the same lower-cased token (duplicate_token); a term
    weighs -100 to 100, a modifier at least 0 and a negator exactly 0 (weight_out_of_range).
    """
    lowered = F.lower("token")
    shared = F.count(F.lit(1)).over(Window.partitionBy(lowered))
    w = F.col("weight")
    checks = [
        ("bad_kind", ~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False))),
        ("not_lower_case", F.col("token") != lowered),
        ("duplicate_token", shared > 1),
        ("weight_out_of_range",
         ((F.col("kind") == TERM) & ((w < -100) | (w > 100)))
         | ((F.col("kind") == MODIFIER) & (w < 0))
         | ((F.col("kind") == NEGATOR) & (w != 0))),
    ]
    flagged = lexicon.select(
        "token", "kind", "weight",
        F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                 lambda p: p.isNotNull()).alias("problems"))
    return flagged.select("token", "kind", "weight", F.explode("problems").alias("problem"))


def problems_in_rows(rows) -> list[tuple[str, str, int, str]]:
    """The rules of `lexicon_problems`, applied to rows already on the driver."""
    shared: dict[str, int] = {}
    for token, _, _ in rows:
        if token is not None:
            shared[token.lower()] = shared.get(token.lower(), 0) + 1
    found = []
    for token, kind, weight in rows:
        if kind not in KINDS:
            found.append((token, kind, weight, "bad_kind"))
        if token is not None and token != token.lower():
            found.append((token, kind, weight, "not_lower_case"))
        if token is not None and shared[token.lower()] > 1:
            found.append((token, kind, weight, "duplicate_token"))
        if weight is not None and ((kind == TERM and not -100 <= weight <= 100)
                                   or (kind == MODIFIER and weight < 0) or (kind == NEGATOR and weight != 0)):
            found.append((token, kind, weight, "weight_out_of_range"))
    return found


def report_problems(problems: list[tuple], strict: bool) -> None:
    """Warn about broken rules, or raise when `strict`."""
    if problems:
        summary = ", ".join(f"{p[0]!r}: {p[3]}" for p in problems[:20])
        if strict:
            raise LexiconError(f"{len(problems)} lexicon problems: {summary}")
        log.warning("lexicon has %d problems: %s", len(problems), summary)


@dataclass(frozen=True)
class Lexicon:
    """A lexicon small enough to inline into the scoring expression.

    Tokens compare lower-cased. A lower-cased token may carry several term entries (for
    example an upper-case and a lower-case spelling); each entry then scores its own hit.
    """

    terms: dict[str, tuple[int, ...]] = field(default_factory=dict)
    modifiers: dict[str, int] = field(default_factory=dict)
    negators: frozenset[str] = frozenset()

    @classmethod
    def from_rows(cls, rows) -> "Lexicon":
        terms: dict[str, list[int]] = {}
        modifiers: dict[str, int] = {}
        negators: set[str] = set()
        for token, kind, weight in rows:
            if token is None or kind is None or weight is None:
                continue
            tok = token.lower()
            if kind == TERM:
                terms.setdefault(tok, []).append(int(weight))
            elif kind == MODIFIER:
                # Two modifiers with one spelling: keep the stronger, deterministically.
                modifiers[tok] = max(int(weight), modifiers.get(tok, int(weight)))
            elif kind == NEGATOR:
                negators.add(tok)
        return cls({k: tuple(sorted(v)) for k, v in terms.items()}, modifiers, frozenset(negators))

    @classmethod
    def from_table(cls, lexicon: DataFrame, strict: bool = False,
                   limit: int = INLINE_LIMIT) -> "Lexicon":
        """Validate a lexicon table and bring it to the driver, which its bounded size allows.

        Problems are logged as warnings, or raised when `strict`. Raises LexiconTooLarge when
        the table has more than `limit` rows; score such a lexicon with `score_by_join`.
        """
        rows = [tuple(r) for r in lexicon.select("token", "kind", "weight").limit(limit + 1).collect()]
        if len(rows) > limit:
            raise LexiconTooLarge(f"lexicon has more than {limit} rows, too many to inline")
        problems = problems_in_rows(rows)
        report_problems(problems, strict)
        return cls.from_rows(rows)

    def entries(self) -> int:
        return sum(len(v) for v in self.terms.values()) + len(self.modifiers) + len(self.negators)


class LexiconTooLarge(ValueError):
    """The lexicon exceeds the inline limit."""
