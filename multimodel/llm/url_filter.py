"""URL filter: listed rules first, then the ratio of two character language models.

Rules allow or block a host with its subdomains below a path. Every other URL is judged by two
smoothed Markov models over characters, one of accepted and one of rejected URLs. Each character is
predicted from the up to three before it, and the estimate for a long context leans on that for the
next shorter one, the more the rarer the context. The mean difference of log-likelihoods per
character is compared with a threshold that lies midway between the two kinds of examples, as
measured on a fifth of them that the models did not learn from.

URLs with a listed word on its own are rejected examples, and those without any in them accepted
ones. Where such a word is part of a longer one, or spelt in another way, only the models judge.

Everything is DataFrame operations. Character windows are counted once over all URLs; the models are
then made from the distinct windows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.sources.tables import table_path

#: Rules: host, path and verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: A URL with one of these words between two signs of its host or path is a rejected example; one that
#: holds such letters within a word is no example.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
#: Characters per window: the predicted one and its context.
WINDOW = 4
#: How many observations the next shorter context counts as.
SMOOTHING = 2.0
#: One example in so many sets the threshold instead of teaching the models.
HELD_OUT = 5

_START, _END = "\u0002", "\u0003"


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(F.col(url), "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_columns(rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):  # the longest is asked first
        fits = (F.concat(F.lit("."), "host").endswith(f".{host}")) & F.col("path").startswith(path)
        found, verdict = F.when(fits, host + path).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def _windows(urls: DataFrame) -> DataFrame:
    """One row per character of each URL and its end: the window of characters that it closes."""
    padded = F.concat(F.lit(_START * (WINDOW - 1)), "host", "path", F.lit(_END))
    return (urls.withColumn("padded", padded)
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("padded") - (WINDOW - 1))))
            .withColumn("window", F.col("padded").substr(F.col("at"), F.lit(WINDOW))).drop("padded", "at"))


def train(urls: DataFrame) -> DataFrame:
    """For each window the log ratio of its last character's probability, accepted over rejected.

    ``urls`` has ``host``, ``path`` and ``rejected``, which is null for URLs to learn nothing from.
    Windows are of every URL, so that later each finds its value.
    """
    counts = (_windows(urls).groupBy("window")
              .agg(F.count_if(~F.col("rejected")).alias("good"), F.count_if("rejected").alias("bad")).checkpoint())
    total = counts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    model = None
    for k in range(1, WINDOW + 1):
        own = (counts.groupBy(F.right("window", F.lit(k)).alias("window"))
               .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
        if model is None:
            estimate = {c: (F.col(c) + SMOOTHING / 256) / ((total[c] or 0) + SMOOTHING) for c in ("good", "bad")}
        else:
            context = F.left("window", F.lit(k - 1))
            shorter = model.select(F.col("window").alias("shorter"), F.col("p_good").alias("q_good"),
                                   F.col("p_bad").alias("q_bad"))
            contexts = own.groupBy(context.alias("context")).agg(F.sum("good").alias("n_good"),
                                                                 F.sum("bad").alias("n_bad"))
            own = (own.join(contexts, context == F.col("context"))
                   .join(shorter, F.right("window", F.lit(k - 1)) == F.col("shorter")))
            estimate = {c: (F.col(c) + SMOOTHING * F.col(f"q_{c}")) / (F.col(f"n_{c}") + SMOOTHING)
                        for c in ("good", "bad")}
        model = own.select("window", estimate["good"].alias("p_good"), estimate["bad"].alias("p_bad"))
    return model.select("window", F.ln(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def judge(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES,
          unwanted: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``ratio`` to ``pages``, which keeps all rows.

    Without any rejected or any accepted example the models can't differ, and URLs without a rule
    are allowed. Columns of these names in ``pages`` are replaced.
    """
    host, path = split_url(url)
    pages = pages.drop("ratio").withColumns({"host": host, "path": path})
    word = F.concat(F.lit("."), "host", "path", F.lit(".")).rlike(
        f"(?i)[^a-z]({'|'.join(unwanted)})[^a-z]")
    within = F.concat("host", "path").rlike(f"(?i){'|'.join(unwanted)}")
    urls = (pages.select("host", "path").distinct()
            .withColumn("example", F.when(word, True).when(~within, False))
            .withColumn("rejected", F.when(F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) > 0, F.col("example")))
            .checkpoint())
    scored = (_windows(urls).join(train(urls), "window").groupBy("host", "path", "example", "rejected")
              .agg(F.avg("ratio").alias("ratio")).checkpoint())

    def end(kind: Column, share: float) -> Column:
        """The ratio at one end of a kind of examples; of all of them if none was held out."""
        kind = F.when(kind, F.col("ratio"))
        return F.coalesce(F.percentile_approx(F.when(F.col("rejected").isNull(), kind), share),
                          F.percentile_approx(kind, share))

    ends = scored.agg(end(~F.col("example"), 0.05).alias("good"), end(F.col("example"), 0.95).alias("bad")).first()
    threshold = float("-inf") if None in (ends.good, ends.bad) else (ends.good + ends.bad) / 2
    rule, verdict = rule_columns(rules)
    return (pages.join(scored.drop("example", "rejected"), ["host", "path"]).withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("ratio") >= threshold, "allow")
                                              .otherwise("block"))))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "ratio")
