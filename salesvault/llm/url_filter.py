"""URL filter: explicit rules first, then the reputation of the page's host.

A host's reputation is the share of its pages that turned out good, shrunk
towards its surroundings: the registered domain's share, which is itself
shrunk towards the share of its suffix, and that towards the share of all
pages.  Each level is a beta-binomial model whose prior strength is estimated
from how much the groups of that level differ (empirical Bayes).  A host with
few outcomes thus stays near its domain, and an unknown host takes its
domain's share.  Pages are blocked when even the upper bound of the host's
posterior stays below ``min_good``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvault.plans.storage import stored

# Rules: verdict and "host/path"; a rule fits its host, all subdomains, and paths that start with its own.
Rules = tuple[tuple[str, str], ...]

# A host is blocked when its share of good pages is below this ...
MIN_GOOD = 0.5
# ... by this many standard deviations of the posterior.
DEVIATIONS = 2.0

# Prior strengths, in pages, that an estimate may take.
WEAKEST, STRONGEST = 1.0, 1000.0

# Second-level names under which country registries register domains.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/ ? #``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, rule in sorted(rules, key=lambda r: len(r[1])):
        of, _, start = rule.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith("/" + start)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, said).otherwise(verdict)
    return name, verdict


def suffix_of(host: Column) -> Column:
    return F.regexp_extract(host, rf"((?:^|\.)(?:{SECOND_LEVEL})\.[a-z]{{2}}|[^.]*)$", 1)


def domain_of(host: Column) -> Column:
    return F.regexp_extract(host, rf"([^.]+\.(?:{SECOND_LEVEL})\.[a-z]{{2}}|[^.]+\.[^.]+|[^.]*)$", 1)


def _shrunk(groups: DataFrame, prior: Column) -> tuple[Column, Column]:
    """Posterior share of good pages and its strength, for groups with ``n``, ``good`` and a ``prior`` share.

    The prior's strength follows from the correlation of outcomes within a
    group, found by comparing the groups' spread around their priors with
    what chance alone would give.
    """
    spread = F.pow(F.col("good") / F.col("n") - prior, 2) * F.col("n") / (prior * (1 - prior))
    found = groups.where("n > 0").agg(
        F.sum(spread).alias("spread"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum(F.pow("n", 2)).alias("squares")
    ).first()
    strength = STRONGEST
    if found["groups"] > 1:
        free = found["groups"] - 1
        room = found["n"] - found["squares"] / found["n"] - free
        if room > 0 and found["spread"] > free:
            strength = min(max(room / (found["spread"] - free) - 1, WEAKEST), STRONGEST)
    total = F.col("n") + F.lit(strength)
    return (F.col("good") + F.lit(strength) * prior) / total, total


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """``host, n, reputation, upper_bound`` from rows of ``host`` and ``good`` (0, 1 or null if unknown)."""
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    # Written once, as every level's estimate reads the counts.
    hosts = stored(hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host"))), "host_outcomes")
    summed = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    every = hosts.agg(*summed).first()
    # One good and one bad page more keep the share of all pages off 0 and 1.
    prior = F.lit(((every["good"] or 0) + 1) / ((every["n"] or 0) + 2))
    known = hosts.groupBy("suffix").agg(*summed)
    known = known.select("suffix", _shrunk(known, prior)[0].alias("prior"))
    domains = hosts.groupBy("domain", "suffix").agg(*summed).join(known, "suffix")
    domains = domains.select("domain", "suffix", _shrunk(domains, F.col("prior"))[0].alias("prior"))
    hosts = hosts.join(domains, ["domain", "suffix"])
    share, strength = _shrunk(hosts, F.col("prior"))
    bound = F.col("reputation") + DEVIATIONS * F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("strength") + 1))
    return hosts.select("host", "n", share.alias("reputation"), strength.alias("strength")).select(
        "host", "n", "reputation", F.least(bound, F.lit(1.0)).alias("upper_bound")
    )


def judge_urls(pages: DataFrame, good: Column, rules: Rules = (), url_col: str = "url", min_good: float = MIN_GOOD) -> DataFrame:
    """``pages`` with ``host, path, rule, reputation, verdict``, replacing columns of these names.

    ``good`` is a column of ``pages``: 1 or 0 where the page's outcome is
    known, else null.  A null url, or one without ``://``, has an empty host
    and path; such pages share one reputation, that of the empty host.
    """
    url = F.col("row")[url_col]
    cut = pages.select(F.struct("*").alias("row"), good.cast("int").alias("good")).select(
        "row", "good", host_of(url).alias("host"), path_of(url).alias("path")
    )
    known = host_reputations(cut.select("host", "good"))
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("upper_bound") < min_good, "block").otherwise("allow")
    added = {"host": F.col("host"), "path": F.col("path"), "rule": rule, "reputation": F.col("reputation"), "verdict": F.coalesce(verdict, by_host)}
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c not in added]
    return cut.join(known, "host").select(*kept, *(c.alias(name) for name, c in added.items()))
