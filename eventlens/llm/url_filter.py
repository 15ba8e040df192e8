"""Blocking and allowing pages by rules on their urls, looked up in a cascade of Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bit_filter import bit_words, contains, positions
from eventlens.llm.common import ascii_lower, settled

MOST_PROBES = 20


@dataclass(frozen=True)
class Rule:
    """Blocks or allows the urls of a host and its subdomains whose path starts with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


def url_host(url: str | Column = "url") -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: str | Column = "url") -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(rules: Sequence[Rule]) -> Column:
    """Keys of all rules that could fit a row's ``host`` and ``path``: the host's last labels, as
    many as a rule's host has, with the start of the path at each length that a rule's path has."""
    lengths = F.array(*[F.lit(n) for n in sorted({len(r.path) for r in rules})])
    dots = F.char_length("host") - F.char_length(F.replace("host", F.lit("."), F.lit("")))
    domains = F.array_compact(
        F.array(*[F.when(dots >= n, F.substring_index("host", ".", -n - 1)) for n in sorted({r.host.count(".") for r in rules})])
    )
    fitting = F.filter(lengths, lambda n: n <= F.char_length("path"))
    return F.flatten(
        F.transform(
            domains, lambda d: F.transform(fitting, lambda n: F.concat(d, F.substring("path", F.lit(1), n)))
        )
    )


@dataclass
class Cascade:
    """Filters that together tell listed keys from all others of a known universe.

    The first filter holds the listed keys, the second the other keys that the first wrongly
    finds, the third the listed keys that the second wrongly finds, and so on until no key is
    wrongly found. So the first filter without a key decides, and no key of the universe is
    judged wrongly.
    """

    levels: list[tuple[Column, int, int]]

    def has(self, key: Column) -> Column:
        found = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            words, bits, probes = self.levels[level]
            hit = contains(words, positions(key, bits, probes, level))
            found = F.when(hit, found).otherwise(F.lit(level % 2 == 1))
        return found


def build_cascade(universe: DataFrame, listed: DataFrame, listed_count: int) -> Cascade:
    """A cascade for the keys in ``listed`` among all distinct ones in ``universe``.

    The first filter is sized so that about as many other keys pass as are listed; only those
    few take part in the further levels. The filters are literals of the lookup, of about 30 bits
    for each listed key.
    """
    levels: list[tuple[Column, int, int]] = []
    inside, others = listed, universe
    size, ratio = listed_count, max(2.0, universe.count() / max(1, listed_count))
    while size:
        probes = min(MOST_PROBES, math.ceil(math.log2(ratio)))
        bits, level = max(64, math.ceil(1.45 * size * probes)), len(levels)
        where = positions("key", bits, probes, level)
        found = bit_words(inside.select(F.explode(F.array(*where)).alias("position"))).first()
        words = F.lit(np.array(found.words, np.int64))
        levels.append((words, bits, probes))
        wrong = others.where(contains(words, where))
        if level == 0:
            wrong = wrong.join(listed, "key", "left_anti")
        wrong = settled(wrong)
        inside, others, size, ratio = wrong, inside, wrong.count(), 4.0
    return Cascade(levels)


def _match_of(action: str) -> Callable[[Column], Column]:
    """A key with its length, which comes first so that the largest match is the longest."""
    return lambda key: F.struct(
        F.char_length(key).alias("length"), key.alias("rule"), F.lit(action).alias("action")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with the longest rule that fits its url, and that rule's action.

    The keys that any page's url could match form the universe of one cascade for each action;
    looking a page up needs no join. A null url, or one without ``://``, has an empty host and
    path and fits no rule. Where no rule fits, ``rule`` is null and ``verdict`` is ``default``.

    Returns row (all given columns as a struct), host, path, rule and verdict.
    """
    parsed = pages.select(
        F.struct(*[pages[c] for c in pages.columns]).alias("row"),
        url_host().alias("host"),
        url_path().alias("path"),
    )
    keyed = parsed.withColumn("keys", rule_keys(rules) if rules else F.array().cast("array<string>"))
    # The outer form, since for the other Spark first works out every row's keys once more to
    # filter out empty ones.
    exploded = keyed.select(F.explode_outer("keys").alias("key"))
    universe = settled(exploded.where(F.col("key").isNotNull()).distinct())
    spark, matches = pages.sparkSession, []
    for action in sorted({r.action for r in rules}):
        keys = sorted({r.key for r in rules if r.action == action})
        listed = spark.createDataFrame([(k,) for k in keys], "key string")
        cascade = build_cascade(universe, listed, len(keys))
        matches.append(F.transform(F.filter("keys", cascade.has), _match_of(action)))
    best = F.array_max(F.concat(*matches)) if matches else F.lit(None).cast("struct<length int, rule string, action string>")
    judged = keyed.withColumn("best", best)
    return judged.select(
        "row", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
