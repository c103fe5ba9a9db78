"""URL filters: rules by host and path, and a Bayes classifier over segmented names for the rest."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import partition_sums
from vidpulse.session import materialize

#: ``verdict, rule``: a rule is a host, with all its subdomains, and the start of a path.
RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
]
#: Name parts of unwanted sites; a host that has one is a blocked example, whatever a rule says.
UNWANTED = """
    adult porn xxx sex casino poker bet bets betting gambling pills viagra pharma cheap spam
    track tracker tracking ads adserver malware phishing warez torrent replica payday
""".split()
BUCKETS = 1 << 14
#: The domain name system's limit for a part of a host; a longer run of letters names no site and stays whole.
LONGEST_LABEL = 63
#: Hosts with more than one in so many pages are dealt over several tasks; there are fewer of them than this.
HOT_SHARE = 200
SALTS = 32

_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_PARTS = re.compile(r"[a-z]+")
_UPPER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def matching_rule(host: str, path: str, rules: list[tuple[str, str]]) -> tuple[str, str] | None:
    """The longest rule that fits, as ``verdict, rule``."""
    fits = [r for r in rules for h, slash, p in [r[1].partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith(slash + p)]
    return max(fits, key=lambda r: len(r[1]), default=None)


def segment(name: str, seen: dict[str, float], total: float) -> list[str]:
    """``name`` as the most probable sequence of words, by a unigram model with ``total`` words counted.

    ``seen`` needs the counts of the pieces of ``name`` only.  A piece that was never seen costs as much as a
    tenth of a word seen once, and more with each letter.
    """
    unknown = math.log(total + 1) + math.log(10)
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        pieces = ((start, name[start:end]) for start in range(end))
        best.append(min((best[start][0] + (math.log((total + 1) / seen[w]) if w in seen else unknown + 3.0 * len(w)), start)
                        for start, w in pieces))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def count_words(pages: DataFrame) -> DataFrame:
    """``word, seen``: every run of two or more letters a-z in the text of the pages, and how often it occurs."""
    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            met = pd.Series([w for text in frame["html"].dropna() for w in _PARTS.findall(re.sub(r"<[^>]*>", " ", text).lower())], dtype=object)
            yield met.value_counts().rename_axis("word").reset_index(name="seen")

    counts = pages.select("html").mapInPandas(words, "word string, seen long").where("length(word) > 1")
    return counts.groupBy("word").agg(F.sum("seen").alias("seen"))


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words`` for each distinct ``name``, split by the word ``counts``.

    Each piece of a name is joined with its count, so no task holds the table
    of words.  Unwanted words are always known, at least as a usual word.
    """
    total, usual = counts.agg(F.sum("seen"), F.median("seen")).first()
    total, usual = float(total or 0), float(usual or 1)
    starts = (names.where(F.length("name").between(2, LONGEST_LABEL))
              .select("name", F.explode(F.sequence(F.lit(1), F.length("name") - 1)).alias("start")))
    pieces = starts.select("name", F.explode(F.expr("transform(sequence(2, length(name) - start + 1), n -> substring(name, start, n))")).alias("word"))
    known = pieces.join(counts, "word").groupBy("name").agg(F.collect_set(F.struct("word", "seen")).alias("known"))

    @F.pandas_udf("array<string>")
    def words(names: pd.Series, known: pd.Series) -> pd.Series:
        found = []
        for name, pieces in zip(names, known):
            if len(name) > LONGEST_LABEL:
                found.append([name])
                continue
            seen = {p["word"]: float(p["seen"]) for p in (() if pieces is None else pieces)}
            seen |= {w: max(seen.get(w, 0.0), usual) for w in UNWANTED if w in name}
            found.append(segment(name, seen, total))
        return pd.Series(found, dtype=object)

    return names.join(known, "name", "left").select("name", words("name", "known").alias("words"))


def host_words(hosts: DataFrame, counts: DataFrame, left_out: Iterable[str] = ()) -> DataFrame:
    """``host, words`` for each distinct ``host`` that has words; those ``left_out`` are none."""
    names = hosts.select("host", F.explode(F.regexp_extract_all("host", F.lit("([a-z]+)"), F.lit(1))).alias("name"))
    names = names.where(~F.col("name").isin(*left_out)) if left_out else names
    found = materialize(segment_names(names.select("name").distinct(), counts), "host-names")
    return names.join(found, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))


def _with_words(addresses: DataFrame, counts: DataFrame, left_out: Iterable[str]) -> DataFrame:
    """``addresses`` with the words of their hosts; hosts with very many pages are joined in several parts."""
    hosts = materialize(addresses.groupBy("host").agg(F.count("*").alias("n")), "hosts")
    pages = hosts.agg(F.sum("n")).first()[0] or 0
    hot = [r["host"] for r in hosts.where(F.col("n") > pages / HOT_SHARE).select("host").collect()]

    def is_hot(host: Column) -> Column:
        return host.isin(*hot) if hot else F.lit(False)

    words = host_words(hosts, counts, left_out)
    salts = F.when(is_hot(F.col("host")), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salt = F.when(is_hot(F.col("host")), F.pmod(F.xxhash64("path", "page_id"), F.lit(SALTS)).cast("int")).otherwise(0)
    return (addresses.withColumn("salt", salt)
            .join(words.select("host", "words", F.explode(salts).alias("salt")), ["host", "salt"], "left").drop("salt"))


def _cells(words, path: str, left_out: set[str]) -> list[int]:
    """Hashed tokens of an address: words of the host and, marked by a slash, of the path; the last cell is the prior's."""
    tokens = [w for w in (() if words is None else words) if w not in left_out] + ["/" + p for p in _PARTS.findall(path.lower()) if p not in left_out]
    return [*(xxhash.xxh32_intdigest(t) % BUCKETS for t in tokens), BUCKETS]


def fit_bayes(addresses: DataFrame, left_out: set[str]) -> np.ndarray:
    """Log-odds of "blocked" per hashed token, and the prior's last, from ``words, path, ruled``.

    Every address is an example: blocked if its host has an unwanted word or
    a rule blocks it.  Counts are multinomial with add-one smoothing.
    """
    unwanted = set(UNWANTED)

    def counts(rows: pd.DataFrame) -> np.ndarray:
        total = np.zeros((2, BUCKETS + 1))
        for words, path, ruled in zip(rows["words"], rows["path"], rows["ruled"]):
            blocked = ruled == "block" or words is not None and not unwanted.isdisjoint(words)
            np.add.at(total[int(blocked)], _cells(words, path, left_out), 1)
        return total

    seen = partition_sums(addresses.select("words", "path", "ruled"), counts, (2, BUCKETS + 1)) + 1
    chances = seen[:, :-1] / seen[:, :-1].sum(axis=1, keepdims=True)
    return np.log(np.append(chances[1] / chances[0], seen[1, -1] / seen[0, -1]))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` per row of ``pages``.

    The longest fitting rule decides; where none fits, the classifier does:
    ``block`` if the log-odds ``score`` is above 0.  It learns from the pages
    that rules decide and from unwanted words, and judges by names: words
    that stand in a rule (``com``, ``en``) are left to the rules.  A null url,
    or one without ``://``, has an empty host and path, a score of 0 and is
    allowed.  Repeated rows are judged alike; an empty table gives no rows.
    """
    rules = RULES if rules is None else rules
    left_out = {w for _, rule in rules for w in _PARTS.findall(rule.lower())}

    @F.pandas_udf("host string, path string, rule string, ruled string")
    def addressed(urls: pd.Series) -> pd.DataFrame:
        split = [split_url(u) for u in urls]
        found = [matching_rule(*address, rules) or (None, None) for address in split]
        return pd.DataFrame([(*address, rule, ruled) for address, (ruled, rule) in zip(split, found)],
                            columns=["host", "path", "rule", "ruled"], dtype=object)

    addresses = materialize(pages.select("page_id", addressed("url").alias("found")).select("page_id", "found.*"), "addresses")
    counts = materialize(count_words(pages), "word-counts")
    addresses = materialize(_with_words(addresses, counts, left_out), "addresses")
    odds = fit_bayes(addresses, left_out)

    @F.pandas_udf("double")
    def score(hosts: pd.Series, words: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([float(odds[_cells(w, path, left_out)].sum()) if host else 0.0 for host, w, path in zip(hosts, words, paths)], dtype=float)

    scored = addresses.select("page_id", "host", "path", "rule", "ruled", score("host", "words", "path").alias("score"))
    verdict = F.coalesce("ruled", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
