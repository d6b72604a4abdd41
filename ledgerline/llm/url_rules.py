"""URL filter: given host and path rules, and association rules mined from the URLs they label.

URLs that a given rule allows or blocks are baskets of tokens with that label.
FP-growth finds the token combinations that go with one label; the rules kept
by support and confidence then judge all other URLs. Each rule is filed under
its rarest token, so a URL meets only rules it may satisfy.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.workspace import checkpoint_root


class Rule(NamedTuple):
    """Holds for the host and its subdomains, for paths that start with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """The lower-cased host after the first '://', and the path up to '?' or '#'; '' where there is none."""
    text = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(F.instr(text, "://") > 0, F.expr(f"substr({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _tokens() -> Column:
    """Parts of a URL that may tell its kind: domain ending, each label of the host, each folder and file ending."""
    labels = F.reverse(F.split("host", r"\."))
    folders = F.filter(F.split("path", "/"), lambda x: x != "")
    named = [
        F.transform(labels, lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x)),
        F.transform(folders, lambda x, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), x)),
        F.array(F.concat(F.lit("ending:"), F.regexp_extract("path", r"\.(\w+)$", 1))),
    ]
    return F.array_distinct(F.concat(*named))


def _given_verdict(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(fits, found).otherwise(out)
    return out


def mine_rules(labelled: DataFrame, least_support: float = 0.01, least_confidence: float = 0.8) -> DataFrame:
    """Rules (rule_id, tokens, verdict, confidence, support) from rows (tokens, verdict)."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    return found.associationRules.where(verdict.startswith("verdict:")).select(
        F.xxhash64(F.array_sort("antecedent"), verdict).alias("rule_id"),
        F.col("antecedent").alias("tokens"),
        F.substring(verdict, 9, 100).alias("verdict"),
        "confidence",
        "support",
    )


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: tuple[Rule, ...] = RULES,
    default: str = "allow",
) -> DataFrame:
    """For each page: (id, host, path, rule, verdict, confidence).

    ``rule`` is the longest given rule that fits, and decides; else it is null
    and the mined rule of the highest confidence, then support, decides, with
    ``default`` where none holds. ``confidence`` is that of the mined rule.

    A null URL or one without '://' has an empty host and path and gets
    ``default``. Repeated rows get equal verdicts. Other columns are not read.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path("url")
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("given", _given_verdict(rules)).withColumn("tokens", _tokens())
    labelled = judged.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict"))
    if not rules or labelled.isEmpty():
        mined = None
    else:
        mined = mine_rules(labelled).checkpoint()

    columns = ["id", "host", "path", F.col("given.rule").alias("rule")]
    if mined is None:
        return judged.select(*columns, F.lit(default).alias("verdict"), F.lit(None).cast("double").alias("confidence")).withColumnRenamed(
            "id", id_col
        )
    # The inverted index: every rule under the token that fewest rules have.
    filed = mined.select("*", F.explode("tokens").alias("token"))
    many = filed.groupBy("token").agg(F.count(F.lit(1)).alias("many"))
    order = Window.partitionBy("rule_id").orderBy("many", "token")
    index = filed.join(many, "token").withColumn("n", F.row_number().over(order)).where("n = 1").drop("n", "many")
    # URLs repeat the same few token sets; each set is judged once.
    sets = judged.where("given is null").select(F.array_sort("tokens").alias("own")).distinct()
    best = (
        sets.select("own", F.explode("own").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("tokens", "own")) == 0)
        .groupBy("own")
        .agg(F.max(F.struct("confidence", "support", "verdict")).alias("mined"))
        .checkpoint()  # stored, so that the join can deal a very common token set to several tasks
    )
    verdict = F.coalesce("given.verdict", "mined.verdict", F.lit(default)).alias("verdict")
    result = [*columns, verdict, F.col("mined.confidence").alias("confidence")]
    decided = judged.where("given is not null").withColumn("mined", F.lit(None).cast(best.schema["mined"].dataType))
    others = judged.where("given is null").withColumn("own", F.array_sort("tokens")).join(best, "own", "left")
    return decided.select(*result).unionByName(others.select(*result)).withColumnRenamed("id", id_col)
