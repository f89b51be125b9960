"""Scoring with a caller-supplied Python function, for scorers that only exist in Python.

The function runs inside an Arrow-batched pandas UDF: Spark ships column batches to Python
workers, never single rows, and the rest of the plan stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions.text import TOKEN_PATTERN
from chatpulse.operators.lexicon import Lexicon
from chatpulse.operators.polarity import SCALE


def with_udf_score(df: DataFrame, text_col: str, scorer: Callable[[str], float],
                   out_col: str = "score") -> DataFrame:
    """Add `out_col` (double) = scorer(text) for each row; null text gives null and the
    scorer is never called with it. One output row per input row."""

    @F.pandas_udf(T.DoubleType())
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else float(scorer(t)), na_action="ignore").astype("float64")

    return df.withColumn(out_col, apply(F.col(text_col)))


_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def _tokens(text: str) -> list[str]:
    """Python twin of the scoring tokenizer."""
    return _TOKEN_RE.findall(text.lower())


def python_polarity(lexicon: Lexicon) -> Callable[[str], float]:
    """A plain-Python scorer with the lexicon rules, to run through `with_udf_score`."""
    terms, mods, negs = lexicon.terms, lexicon.modifiers, lexicon.negators

    def score(text: str) -> float:
        toks = _tokens(text)
        total = hits = 0
        for i, tok in enumerate(toks):
            weights = terms.get(tok)
            if not weights:
                continue
            prev = toks[i - 1] if i >= 1 else None
            prev2 = toks[i - 2] if i >= 2 else None
            mod = mods.get(prev)
            negated = prev in negs or (mod is not None and prev2 in negs)
            bang = i + 1 < len(toks) and toks[i + 1] == "!"
            factor = (mod if mod is not None else 100) * (-1 if negated else 2) * (5 if bang else 4)
            for w in weights:
                total += max(-SCALE, min(SCALE, w * factor))
                hits += 1
        return 0.0 if hits == 0 else total / (SCALE * hits)

    return score
