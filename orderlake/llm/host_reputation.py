"""URL filtering by explicit rules and, beyond them, by the reputation of hosts.

A rule such as ``example.org/en/`` names a host and the start of a path; it fits
that host and all its subdomains, and of several the longest decides.

Reputation is learned from pages with a known outcome (bad or not). A host's share
of bad pages follows a beta distribution around that of its registered domain, the
domain's around that of its suffix, and the suffix's around that of all pages. How
strongly a level holds to the one above is estimated from how much the groups
differ. A host with few pages thus leans on its relatives. It is blocked if even
the lower bound of its posterior share of bad pages is above the limit. A group's
prior never counts the group's own pages, and it weighs no more than the pages it
rests on, so a host alone in its domain is judged by its own record. Suffixes are those under which names are
registered, such as ``com`` and ``co.uk``, by the rules of the Public Suffix List.

A url that is null or has no ``://`` has an empty host and path; such pages share
one host. Repeated rows are judged alike, and empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared_tables import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SUFFIX_LIST = Path(__file__).with_name("public_suffix_list.dat")


def host_of(url: str = "url") -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def site_of(host: Column) -> Column:
    """A host without user name, port and final dot, under which its pages' outcomes are summed."""
    return F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")


def path_of(url: str = "url") -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, else null."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))


def public_suffixes() -> list[str]:
    """The rules of the Public Suffix List that comes with this package."""
    lines = SUFFIX_LIST.read_text(encoding="utf-8").splitlines()
    return [line for line in lines if line and not line.startswith("//")]


def _suffix_table(suffixes: Iterable[str]) -> pa.Table:
    """(tail, exception, size): hosts that end in ``tail`` have a suffix of ``size`` labels, names also in ASCII form."""
    rows = set()
    for rule in suffixes:
        name = rule.removeprefix("!").removeprefix("*.")
        size = name.count(".") + 1 + rule.startswith("*.") - rule.startswith("!")
        rows |= {(form, rule.startswith("!"), size) for form in (name, name.encode("idna").decode())}
    types = [("tail", pa.string()), ("exception", pa.bool_()), ("size", pa.int32())]
    return pa.Table.from_pylist([dict(zip(("tail", "exception", "size"), row)) for row in sorted(rows)], pa.schema(types))


def with_domains(hosts: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """``hosts``, whose ``host`` is distinct, with each host's ``suffix`` and registered ``domain``.

    The longest fitting rule decides, an exception before all others; without any
    the suffix is the last label. A host that is itself a suffix is its own domain.
    So is an IP address; all addresses share the suffix ``[ip]``.
    """
    address = F.col("host").rlike(r"^([0-9]{1,3}(\.[0-9]{1,3}){3}|\[.*\])$")
    rules = _suffix_table(suffixes)
    longest = max((tail.count(".") + 1 for tail in rules["tail"].to_pylist()), default=1)
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, -n, n), ".")
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))), last)
    fitting = F.when(F.col("size") <= F.size(labels), F.struct("exception", "size"))
    found = (hosts.withColumn("tail", F.explode(tails)).join(F.broadcast(hosts.sparkSession.createDataFrame(rules)), "tail", "left")
             .groupBy(*hosts.columns).agg(F.coalesce(F.max(fitting)["size"], F.lit(1)).alias("size")))
    return found.select(*hosts.columns, F.when(address, "[ip]").otherwise(last(F.col("size"))).alias("suffix"),
                        F.when(address, F.col("host")).otherwise(last(F.least(F.col("size") + 1, F.size(labels)))).alias("domain"))


def _strength(groups: DataFrame, level: str, parent: str) -> float:
    """How many pages of its own a group needs to outweigh its parent, by the method of moments."""
    share, mean = F.col(f"{level}_bad") / F.col(f"{level}_n"), F.col(f"{parent}_bad") / F.col(f"{parent}_n")
    spread = F.try_divide(F.sum(F.col(f"{level}_n") * (share - mean) ** 2), F.sum(F.col(f"{level}_n") * mean * (1 - mean)))
    found = groups.agg((spread * F.sum(f"{level}_n")).alias("spread"), F.count("*").alias("groups"),
                       F.sum(f"{level}_n").alias("n")).first()
    if not found.spread or found.n <= found.groups:
        return 100.0
    related = (found.spread - found.groups) / (found.n - found.groups)
    return min(1000.0, max(2.0, 1 / related - 1)) if related > 0 else 1000.0


def _at_most(strength: float, known: Column) -> Column:
    """The strength of a prior whose mean is itself known from only so many pages: the two uncertainties add up."""
    return 1 / (1 / F.lit(strength) + 1 / known)


def reputations(outcomes: DataFrame, bound: float = 1.64, suffixes: Iterable[str] | None = None) -> DataFrame:
    """(host, bad_share, least_bad_share) from pages with ``host`` and a boolean ``bad``.

    ``bound`` is the number of standard deviations between the posterior mean and
    its lower bound. Pages whose outcome is null do not count. ``suffixes`` are rules
    in the notation of the Public Suffix List, by default all of that list.
    """
    chain = [("host", ["host", "domain", "suffix"]), ("domain", ["domain", "suffix"]), ("suffix", ["suffix"])]
    hosts = outcomes.where("bad is not null").groupBy("host").agg(
        F.count("*").alias("host_n"), F.sum(F.col("bad").cast("long")).alias("host_bad"))
    table = stored(with_domains(hosts, public_suffixes() if suffixes is None else suffixes), "host-outcomes")
    sums = {"host": table}
    for (below, _), (level, keys) in zip(chain, chain[1:]):
        sums[level] = sums[below].groupBy(*keys).agg(F.sum(f"{below}_n").alias(f"{level}_n"), F.sum(f"{below}_bad").alias(f"{level}_bad"))
    total = sums["suffix"].agg(F.sum("suffix_n"), F.sum("suffix_bad")).first()
    every = {"all_n": F.lit(float(total[0] or 1)), "all_bad": F.lit(float(total[1] or 0))}
    sums["suffix"] = sums["suffix"].withColumns(every)
    sums["domain"] = sums["domain"].join(sums["suffix"], "suffix")
    sums["host"] = sums["host"].join(sums["domain"].drop("suffix"), "domain")
    mean, known = F.col("all_bad") / F.col("all_n"), F.col("all_n")
    for level, below, parent in (("suffix", "domain", "all"), ("domain", "host", "suffix")):
        strength = _at_most(_strength(sums[level], level, parent), known)
        others = (F.col(f"{level}_bad") - F.col(f"{below}_bad"), F.col(f"{level}_n") - F.col(f"{below}_n"))
        mean, known = (others[0] + strength * mean) / (others[1] + strength), others[1] + strength
    strength = _at_most(_strength(sums["host"], "host", "domain"), known)
    good, bad = F.col("host_n") - F.col("host_bad") + strength * (1 - mean), F.col("host_bad") + strength * mean
    size = good + bad
    return sums["host"].select("host", (bad / size).alias("bad_share"), F.greatest(
        F.lit(0.0), bad / size - bound * F.sqrt(bad * good / (size * size * (size + 1)))).alias("least_bad_share"))


def judge_urls(pages: DataFrame, rules: dict[str, str], bad: Column, limit: float = 0.2, key: str = "page_id",
               suffixes: Iterable[str] | None = None) -> DataFrame:
    """Every page's key, ``host``, ``path``, fitting ``rule``, ``verdict`` (allow or block) and ``least_bad_share``.

    ``rules`` maps a rule to its verdict; ``bad`` tells the outcome of a page.
    ``suffixes`` are as for ``reputations``.
    """
    parsed = pages.select(F.col(key), host_of().alias("host"), path_of().alias("path"), bad.alias("bad"))
    known = reputations(parsed.select(site_of(F.col("host")).alias("host"), "bad"), suffixes=suffixes).withColumnRenamed("host", "site")
    ruled = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    return (parsed.drop("bad").withColumns({"rule": matching_rule(list(rules)), "site": site_of(F.col("host"))}).join(known, "site", "left")
            .select(key, "host", "path", "rule",
                    F.coalesce(ruled, F.when(F.col("least_bad_share") > limit, "block"), F.lit("allow")).alias("verdict"),
                    "least_bad_share"))
