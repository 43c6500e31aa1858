"""URL filtering by host and path rules, and by character models where no rule fits.

Two Markov models of the characters of a URL are learned, one from the URLs
that rules allow and one from those that rules block. Each predicts a
character from up to three before it, blending shorter contexts in where
longer ones were rarely seen. A URL without a rule is judged by the difference
of its two log-likelihoods per character.

What the rules themselves name says which rule fits, not what kind of page it
is. So the models neither learn nor score a host's ending and a path's first
folders that occur in a rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import text as tx

ORDER = 3
_ALPHABET = "abcdefghijklmnopqrstuvwxyz./-_:?=&%#"
#: Symbols: 0 stands before a URL, 1 is any digit, 2 any other byte.
_SYMBOLS = len(_ALPHABET) + 3
_CODES = np.full(256, 2, dtype=np.int64)
_CODES[48:58] = 1
for _k, _c in enumerate(_ALPHABET):
    _CODES[ord(_c)] = _CODES[ord(_c.upper())] = _k + 3
_BINS = 2001
#: Share of the URLs allowed by rules that the models would allow too.
KEEP_SHARE = 0.99


@dataclass(frozen=True)
class Rule:
    """What happens to URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def beyond_rules(url: Column, host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """What is left of a URL without its top-level domain and the host names and folders that any of the rules names."""
    names = "|".join(re.escape(name) for name in sorted({name for rule in rules for name in rule.host.split(".")}))
    starts = {start for rule in rules for start in (rule.path, rule.path[: rule.path.rfind("/") + 1])}
    folders = "|".join(re.escape(start) for start in sorted(starts, key=lambda start: (-len(start), start)))
    own_name = F.regexp_replace(F.regexp_replace(host, r"(^|\.)[^.]*$", ""), rf"((^|\.)({names}))+$", "")
    return F.concat(own_name, F.lit("/"), F.regexp_replace(path, f"^({folders})/*", ""), F.regexp_extract(url, r"(?s)[?#].*$", 0))


def _contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each character of all URLs, the code of it and the ``ORDER`` symbols before it, and its URL's number."""
    data, offsets = tx.utf8(column)
    owner, codes = tx.owners(offsets), _CODES[data]
    place = np.arange(len(data)) - offsets[:-1][owner]
    out = codes.copy()
    for k in range(1, ORDER + 1):
        before = np.zeros_like(codes)
        before[k:] = codes[:-k] if k < len(codes) else codes[:0]
        out += np.where(place >= k, before, 0) * _SYMBOLS**k
    return out, owner


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log-probability of every symbol after every context; a context counts as much as it was seen to vary."""
    table = counts.astype(np.float64).reshape((_SYMBOLS,) * (ORDER + 1))
    blend = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for k in range(ORDER + 1):
        seen = table.sum(axis=tuple(range(ORDER - k)))
        kinds = np.maximum((seen > 0).sum(axis=-1, keepdims=True), 1)
        blend = (seen + kinds * blend) / (seen.sum(axis=-1, keepdims=True) + kinds)
    return np.log(blend).astype(np.float32).ravel()


def learn_ratio(urls: DataFrame) -> np.ndarray:
    """Log-likelihood difference (allow less block) of each symbol after each context, from all of ``urls`` (shown, verdict)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _SYMBOLS ** (ORDER + 1)), dtype=np.int64)
        for part in tx.sliced(batches, "shown"):
            codes, owner = _contexts(part.column("shown"))
            allowed = part.column("allowed").to_numpy(zero_copy_only=False)[owner]
            for side in (0, 1):
                totals[side] += np.bincount(codes[allowed == side], minlength=totals.shape[1])
        side, code = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(side), pa.array(code), pa.array(totals[side, code])], ["allowed", "code", "n"])

    labelled = urls.where("shown is not null").select("shown", (F.col("verdict") == "allow").cast("int").alias("allowed"))
    summed = labelled.mapInArrow(count, "allowed long, code long, n long").groupBy("allowed", "code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, _SYMBOLS ** (ORDER + 1)))
    counts[summed["allowed"].to_numpy(), summed["code"].to_numpy()] = summed["n"].to_numpy()
    return _log_likelihoods(counts[1]) - _log_likelihoods(counts[0])


def score_urls(pages: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``pages`` with llr: the mean log-likelihood difference of the characters of ``shown``, 0 for an empty or null one."""
    shared = pages.sparkSession.sparkContext.broadcast(ratio)

    @F.pandas_udf("double")
    def llr(url):
        column = pa.array(url, pa.string())
        codes, owner = _contexts(column)
        sums = np.bincount(owner, weights=shared.value[codes], minlength=len(column))
        return pd.Series(sums / np.maximum(np.bincount(owner, minlength=len(column)), 1))

    return pages.withColumn("llr", llr("shown"))


def calibrate(allowed: DataFrame, keep_share: float) -> float:
    """The highest threshold on llr, 0 at most, that keeps ``keep_share`` of the rows of ``allowed`` (llr).

    At 0 a URL looks as much like blocked ones as like allowed ones.

    Scores are counted in narrow bins, so the driver gets a histogram of fixed size.
    """
    limit = 5.0
    at = F.greatest(F.lit(0), F.least(F.lit(_BINS - 1), F.floor((F.col("llr") + limit) / (2 * limit) * _BINS))).cast("int")
    bins = np.zeros(_BINS)
    for row in allowed.groupBy(at.alias("bin")).count().collect():
        bins[row["bin"]] = row["count"]
    lost = np.append(0, np.cumsum(bins))
    return min(0.0, float(np.flatnonzero(lost <= (1 - keep_share) * lost[-1])[-1]) / _BINS * 2 * limit - limit)


def filter_urls(pages: DataFrame, rules: Sequence[Rule], keep_share: float = KEEP_SHARE) -> DataFrame:
    """Judge every ``url`` of ``pages`` (page_id, url): page_id, host, path, rule, verdict, llr.

    ``verdict`` is that of the longest fitting rule (``rule``, as host and
    path), else ``allow`` if the URL looks more like allowed ones, or at least as
    much so as the share ``keep_share`` of them. The models learn from what
    ``beyond_rules`` leaves of URLs for which a rule decides, two thirds of all
    hosts; the others set the threshold. If those URLs are
    all of one kind, or there are none, a URL without a rule is allowed. A null url has an empty host and path and no rule. One row per
    input row; further columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    shown = beyond_rules(F.col("url"), F.col("host"), F.col("path"), rules).alias("shown")
    judged = judged.select("page_id", "host", "path", shown, "found.rule", F.col("found.verdict").alias("verdict"))
    ruled = judged.where("verdict is not null")
    both = {row["verdict"] for row in ruled.select("verdict").distinct().collect()} == {"allow", "block"}
    # Hosts that the models know look better than others, so the threshold comes from hosts that they don't.
    unseen = F.pmod(F.xxhash64("host"), F.lit(3)) == 0
    scored = score_urls(judged, learn_ratio(ruled.where(~unseen)) if both else np.zeros(_SYMBOLS ** (ORDER + 1), dtype=np.float32))
    threshold = calibrate(scored.where(unseen & (F.col("verdict") == "allow")), keep_share) if both else 0.0
    verdict = F.coalesce("verdict", F.when(F.col("llr") >= threshold, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "llr")
