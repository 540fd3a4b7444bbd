"""URL filter: list rules first, gradient-boosted trees on lexical features for the rest.

URLs that a rule decides are the labelled examples; the trees learn from a sample
of at most about ``MAX_EXAMPLES`` of them what blocked and allowed URLs look like,
and judge the URLs without a rule.

Host and path are what stands after the first "://"; the host ends before the
first "/", "?" or "#" and A-Z in it are lower-cased, the path ends before "?" or
"#".  A missing URL, or one without "://", has both empty and is judged by the
trees.  Without examples of both verdicts there are no trees, and URLs without a
rule get the only verdict seen, or "allow".  Repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import table

#: Bound of the training sample.
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, and paths that start with the rule's: ``example.org/es/``."""

    text: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.text.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)


RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)

#: Host endings of more than one label are rare; the last label stands for the suffix.
FEATURES = ("length", "host_length", "host_depth", "path_length", "path_depth", "digits", "path_digits", "entropy",
            "parameters", "hyphens", "secure", "suffix_length", "suffix_share", "folder_length", "folder_share")


def with_parts(urls: DataFrame, url: str) -> DataFrame:
    """Add host and path."""
    rest = F.when(F.instr(F.col(url), "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    return urls.withColumns({
        "host": F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1), F.lit(""))})


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    letters = F.split(text, "")
    n = F.size(letters)
    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - (
        lambda p: p * F.log2(p))(F.size(F.filter(letters, lambda x: x == c)) / n))


def with_features(urls: DataFrame, url: str) -> DataFrame:
    """Lexical features of a URL, and how common its host suffix and first folder are among all URLs."""
    text = F.coalesce(F.col(url), F.lit(""))
    out = urls.withColumns({"_suffix": F.substring_index("host", ".", -1), "_folder": F.substring_index(F.substring_index("path", "/", 2), "/", -1)})
    total = F.lit(max(1, urls.count()))
    for part in ("suffix", "folder"):
        # long-tailed folders are told apart by their length; only common ones get a share
        counts = (out.groupBy(f"_{part}").count().where(F.col("count") * 1000 >= total)
                  .select(F.col(f"_{part}"), (F.col("count") / total).alias(f"{part}_share")))
        # at most 1,000 values can each have a thousandth of the rows
        out = out.join(F.broadcast(counts), f"_{part}", "left").fillna(0.0, [f"{part}_share"])
    digits = lambda c: F.length(F.regexp_replace(c, "[^0-9]", "")) / F.greatest(F.length(c), F.lit(1))
    return out.withColumns({k: v.cast("double") for k, v in {
        "length": F.length(text), "host_length": F.length("host"), "host_depth": F.size(F.split("host", r"\.")),
        "path_length": F.length("path"), "path_depth": F.size(F.split("path", "/")),
        "digits": digits(text), "path_digits": digits(F.col("path")), "entropy": _entropy(text),
        "parameters": F.length(F.regexp_replace(text, "[^=]", "")), "hyphens": F.length(F.regexp_replace(text, "[^-_]", "")),
        "secure": text.startswith("https:"), "suffix_length": F.length("_suffix"), "folder_length": F.length("_folder"),
    }.items()})


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url", key: str = "page_id",
               max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``key``, host, path, rule (the longest that fits, else null), verdict, and block_probability where trees judged."""
    urls = with_parts(pages.select(F.col(key), F.col(url).cast("string").alias("_url")), "_url")
    chosen = [(r, r.fits(F.col("host"), F.col("path"))) for r in sorted(rules, key=lambda r: -len(r.text))]
    first = lambda value: F.coalesce(F.lit(None).cast("string"), *(F.when(fit, F.lit(value(r))) for r, fit in chosen))
    urls = with_features(urls.withColumns({"rule": first(lambda r: r.text), "_verdict": first(lambda r: r.verdict)}), "_url")
    labels = {r["_verdict"]: r["count"] for r in urls.groupBy("_verdict").count().collect() if r["_verdict"]}
    columns = [key, "host", "path", "rule"]
    if len(labels) < 2:
        only = next(iter(labels), "allow")
        return urls.select(*columns, F.coalesce("_verdict", F.lit(only)).alias("verdict"), F.lit(None).cast("double").alias("block_probability"))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(urls)
    share = min(1.0, max_examples / sum(labels.values()))
    examples = (assembled.where(F.col("_verdict").isNotNull())
                .where(F.pmod(F.xxhash64(key, "_url"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
                .select("_features", (F.col("_verdict") == "block").cast("double").alias("_label"))
                .repartition(4).persist())
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=15, maxDepth=4, maxBins=32, seed=1,
                          predictionCol="_prediction").fit(examples)
    examples.unpersist()
    judged = trees.transform(assembled)
    return judged.select(
        *columns,
        F.coalesce("_verdict", F.when(F.col("_prediction") == 1, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("_verdict").isNull(), vector_to_array("probability")[1]).alias("block_probability"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: page_id, host, path, rule, verdict, block_probability."""
    return judge_urls(table(spark, tables_dir, "pages"))
