"""Address filter: a logistic regression on hashed character n-grams, under explicit rules.

The model reads host and path only, so pages can be dropped before they are
fetched or parsed. It is trained here, on a small table of labelled addresses. Rules for hosts and paths go before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of site names, labelled by hand: gambling, pills, adult, loan and download bait, and ordinary sites.
UNWANTED = """
casino poker slots jackpot bets betting bonus win free cheap pills viagra pharmacy meds xxx adult porn sexy
loans payday cash crack warez replica prize profit
""".split()
ORDINARY = """
encyclopedia university herald garden software library weather book recipes museum forum health travel school
science hotel maps theatre parliament satellite photo bakery football printer engineering radio river institute
nature education transport information mountain northern history music stone weaver design nation heritage
anthropology stories ethics mathematics translation union thing earth tree house attention
""".split()
#: What stands before and after the name; sites of both kinds have them alike.
BEFORE = ("http://", "https://www.", "http://m.", "https://blog.")
AFTER = (".com/en/1570.html", ".org/837/", ".net/fr/7424", ".com/de/6652", ".example.com/en/5462", ".example.net/es/", ".info")
#: Each name part occurs alone and joined to so many others of its kind.
PARTNERS = 8


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The training table ``(url, label)``, 1 for unwanted addresses."""
    sites = [(site, label) for label, parts in ((1, UNWANTED), (0, ORDINARY)) for k, part in enumerate(parts)
             for site in (part, *(f"{part}-{parts[(k + step) % len(parts)]}" for step in range(1, PARTNERS)))]
    table = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, sites)) + " AS named(site, label)")
    before = F.array(*map(F.lit, BEFORE))[F.pmod(F.crc32(F.concat("site", "after")), F.lit(len(BEFORE))).cast("int")]
    return (table.withColumn("after", F.explode(F.array(*map(F.lit, AFTER))))
            .select(F.concat(before, "site", "after").alias("url"), "label"))


GRAMS = (3, 4, 5)
FEATURES = 1 << 18
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (after the first ``://``, A-Z in lower case) and ``path`` (without query and
    fragment); both are empty for an address that is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def _grams(text: Column) -> Column:
    """All character n-grams of a text between border marks, with every digit taken as 0."""
    marked = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]", "0"), F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1))),
                         lambda i, n=n: F.substring(marked, i, F.lit(n))) for n in GRAMS]
    return F.concat(*grams)


def _features(urls: DataFrame) -> DataFrame:
    """Adds the hashed n-grams: those of the host and those of the path are told apart."""
    named = lambda tag, text: F.transform(_grams(text), lambda g: F.concat(F.lit(tag), g))
    grams = F.concat(named("host ", F.col("host")), named("path ", F.lower("path")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(
        urls.withColumn("grams", grams)).drop("grams")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """The model for a table of labelled addresses ``(url, label)``, 1 for unwanted ones."""
    return LogisticRegression(regParam=0.001, maxIter=50).fit(_features(with_host_and_path(labelled)).coalesce(1))


def _matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits: its host or a subdomain, and a path that starts like its own."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, str],
               labelled: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages(page_id, url)``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Where none fits, the verdict is
    ``block`` if the model's probability ``score`` is at least one half. A null or
    malformed address has an empty host and path, fits no rule and is judged by the
    model's prior. Repeated rows give repeated results, an empty table an empty one.
    """
    model = train(labelled_urls(spark) if labelled is None else labelled)
    judged = model.transform(_features(with_host_and_path(pages.select("page_id", "url"))))
    score = vector_to_array("probability")[1]
    verdict = reduce(lambda rest, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(rest), rules,
                     F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return (judged.select("page_id", "host", "path", _matching_rule(rules).alias("rule"), score.alias("score"))
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score"))
