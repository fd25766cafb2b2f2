"""Quality rules on documents, judged by host.

Each rule marks documents; a host's rate of marked documents is shrunk towards
the rate of all hosts by a beta prior fitted to them, so that a host with few
documents isn't judged by chance. All documents of a host whose shrunk rate is
too high for any rule are dropped, besides those that fail a base rule themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import in_small_batches, staged

SYMBOLS = "#*$%&|<>"
# Marked documents of a host count against it.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * word_chars",
    "repeated_lines": "n_dup_lines > 0 AND 2 * n_dup_lines > n_lines",
}
BASE_RULES = ("short", "repetitive")


def text_measures(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, repeated words and lines of a text.

    Words are runs of characters other than ASCII white space. A repeated line
    has a word and equals an earlier line. Repeated words lie in runs of three
    words that occur more than once, the first occurrence included.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            _repeated_words(words), len(lines))


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words])
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, run, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(times[run] > 1)
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


def measures(text: Column) -> Column:
    """Column of ``text_measures``."""

    @F.pandas_udf("n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, n_lines LONG")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.array([text_measures(t) for t in texts], np.int64).reshape(-1, 6))

    return measured(text)


def judge_hosts(documents: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Shrunk rate of each rule for every host, and ``host_kept``.

    ``documents`` has ``host`` and a boolean column per rule. The prior of a rule
    has the mean and variance of the hosts' rates, weighted by their documents.
    Only four numbers per rule reach the driver.
    """
    hosts = documents.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("docs"), *(F.count_if(name).alias(name) for name in RULES))
    rates = {name: F.col(name) / F.col("docs") for name in RULES}
    fit = hosts.agg(F.sum("docs"), *(F.sum(F.col("docs") * rates[n]) for n in RULES),
                    *(F.sum(F.col("docs") * rates[n] * rates[n]) for n in RULES)).first()
    for i, name in enumerate(RULES):
        mean = (fit[1 + i] or 0) / (fit[0] or 1)
        spread = max((fit[1 + len(RULES) + i] or 0) / (fit[0] or 1) - mean * mean, 1e-6)
        weight = max(mean * (1 - mean) / spread - 1, 1.0)
        hosts = hosts.withColumn(f"{name}_rate", (F.col(name) + mean * weight) / (F.col("docs") + weight))
    kept = F.greatest(*(F.col(f"{name}_rate") for name in RULES)) <= max_rate
    return hosts.select("host", *(f"{name}_rate" for name in RULES), kept.alias("host_kept"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer
    than 50 words, or over half of them repeated), ``kept`` (neither the document
    fails a base rule nor its host is dropped) and ``host``. Null texts have no
    words. Documents without a host are judged by the base rules alone. Other
    columns are not read.
    """
    rows = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                       measures(F.col(text_col)).alias("m"))
    rows = staged(rows.select("id", "host", "m.*"), "text-measures")
    for name, rule in RULES.items():
        rows = rows.withColumn(name, F.expr(rule))
    failed = F.expr(" OR ".join(BASE_RULES))
    return (rows.join(judge_hosts(rows, max_rate).select("host", "host_kept"), "host", "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.coalesce("host_kept", F.lit(True))).alias("kept"), "host"))
