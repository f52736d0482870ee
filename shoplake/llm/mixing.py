"""Mixing sources to target weights under a token budget.

Sources form a tree: domain, language, source. The budget flows down the
tree by weight. A node can give no more than its tokens times the epochs
allowed; what one cannot give goes to its siblings by weight, and only what
they cannot take either moves up a level. Each leaf then gives the first
tokens of its seeded epochs: whole passes over its documents, and a prefix of
one more pass in a random order fixed by the seed. All of it is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

LEVELS = ("domain", "lang", "source")
NAMED = LEVELS[1:]  # a source belongs to one domain, so these two name a leaf
BUCKETS_BITS = 16  # a leaf's random order is cut into 65,536 buckets to find where its prefix ends

#: Default mixture. Names that are not listed get a weight of 1; a weight of 0 leaves a group out.
WEIGHTS = {"domain": {"large": 3.0, "medium": 4.0, "small": 3.0},
           "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}, "source": {}}
#: Without a list of domains, sources are grouped by their share of all tokens, so that a few large ones cannot fill the mixture.
SIZES = {"large": 0.1, "medium": 0.01}
SMALL = "small"
OTHER_DOMAIN = "other"
MAX_EPOCHS = 2
SEED = 42


def with_domain(leaves: DataFrame, domains: dict[str, list[str]] | None) -> DataFrame:
    """``leaves`` (lang, source, tokens) with the ``domain`` of each source, by ``domains`` or by size."""
    if domains is not None:
        named = reduce(lambda case, item: case.when(F.col("source").isin(item[1]), item[0]), domains.items(), F)
        return leaves.withColumn("domain", named.otherwise(OTHER_DOMAIN) if domains else F.lit(OTHER_DOMAIN))
    share = F.sum("tokens").over(Window.partitionBy("source")) / F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    named = reduce(lambda case, item: case.when(F.col("share") >= item[1], item[0]), SIZES.items(), F)
    return leaves.withColumn("share", F.when(F.col("tokens") > 0, share)).withColumn(
        "share", F.max("share").over(Window.partitionBy("source"))).withColumn("domain", named.otherwise(SMALL)).drop("share")


def words(text: Column) -> Column:
    """The default measure of tokens: words between white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def weight_of(level: str, weights: dict[str, dict[str, float]]) -> Column:
    listed = [F.when(F.col(level) == name, weight) for name, weight in weights.get(level, {}).items()]
    return F.coalesce(*listed, F.lit(1.0))


def leaf_budgets(leaves: DataFrame, budget: Column, weights: dict[str, dict[str, float]], max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the ``budget`` of each in tokens.

    Among siblings everyone gets the same multiple of its weight, unless that
    is more than it has; the multiple is found by going through them from the
    scarcest. Leaves with a weight of 0 at any level are left out.
    """
    shares = leaves.withColumn("has", F.col("tokens") * float(max_epochs)).withColumn("budget", budget)
    for depth, level in enumerate(LEVELS):
        path, parent = list(LEVELS[: depth + 1]), list(LEVELS[:depth])
        nodes = shares.groupBy(*path).agg(F.sum("has").alias("node_has"), F.first("budget").alias("given"))
        nodes = nodes.withColumn("weight", weight_of(level, weights)).where("weight > 0")
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        scarcest = siblings.orderBy(F.col("node_has") / F.col("weight"), level)
        before = F.coalesce(F.sum("node_has").over(scarcest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(scarcest.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("multiple", (F.col("given") - before) / rest)
        enough = F.col("node_has") / F.col("weight") >= F.col("multiple")
        nodes = nodes.withColumn("multiple", F.max(F.when(enough, F.col("multiple"))).over(siblings))
        nodes = nodes.select(*path, F.least("node_has", F.coalesce(F.col("multiple") * F.col("weight"), "node_has")).alias("node_budget"))
        shares = (shares.join(nodes, path).withColumn("budget", F.col("node_budget")).drop("node_budget"))
    return shares.drop("has")


def mix_sources(docs: DataFrame, weights: dict[str, dict[str, float]] | None = None, budget_share: float = 1.0,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED, key: str = "doc_id", text: str = "text",
                source: str = "source", lang: str = "lang", epoch: str | None = None,
                domains: dict[str, list[str]] | None = None, domain: str | None = None) -> DataFrame:
    """Rows of ``docs`` chosen so that their tokens follow the target weights, each once per epoch it is part of.

    The budget is ``budget_share`` of all tokens. Within a leaf, documents
    are taken in an order that depends only on ``seed``, the epoch and their
    ids, up to the last one that fits; rows with the same id go together.
    Null languages and sources are groups of their own. Documents without
    tokens cost nothing and come with every epoch of their leaf that starts.
    ``domains`` lists the sources of each domain; sources on no list form the
    domain "other". Without it, domains are size classes of sources (see
    ``SIZES``). ``epoch`` and ``domain`` name columns for the number of the
    pass and the domain.
    """
    weights = WEIGHTS if weights is None else weights
    if any(weight < 0 for level in weights.values() for weight in level.values()):
        raise ValueError("weights must not be negative")
    leaf = [F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")]
    sized = materialize(docs.select(F.col(key).alias("id"), *leaf, words(F.col(text)).alias("tokens")), "sizes")

    leaves = with_domain(sized.groupBy(*NAMED).agg(F.sum("tokens").alias("tokens")), domains)
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0))) * budget_share
    budgets = leaf_budgets(leaves.withColumn("all", total), F.col("all"), weights, max_epochs).drop("all")
    budgets = budgets.withColumn("budget", F.round("budget").cast("long"))
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1).cast("int")
    plans = materialize(budgets.withColumn("passes", passes)
                        .withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens")).drop("tokens"), "budgets")

    # where the prefix of the last, partial pass ends: first the bucket, then the place in it
    order = F.xxhash64(F.lit(seed), F.col("passes"), F.col("id"))
    placed = sized.join(plans, list(NAMED)).withColumn("order", order).withColumn("bucket", F.shiftright("order", 64 - BUCKETS_BITS))
    buckets = placed.groupBy(*LEVELS, "bucket", "rest").agg(F.sum("tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("bucket"))
    last = (buckets.withColumn("upto", running).where(F.col("upto") > F.col("rest")).groupBy(*LEVELS)
            .agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("tokens")).alias("before")), "bucket").alias("last"))
            .select(*LEVELS, "last.bucket", "last.before"))
    inside = placed.join(last, [*LEVELS, "bucket"]).withColumn(
        "upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("order")))
    ends = inside.where(F.col("upto") <= F.col("rest")).groupBy(*LEVELS).agg(F.max("order").alias("end"))
    start = F.shiftleft(F.col("bucket").cast("long"), 64 - BUCKETS_BITS)  # every earlier bucket is taken whole
    cuts = (plans.join(last, list(LEVELS), "left").join(ends, list(LEVELS), "left")
            .select(*[F.col(c).alias(f"__{c}") for c in LEVELS], F.col("passes").alias("__passes"), F.col("rest").alias("__rest"),
                    start.alias("__start"), F.col("end").alias("__end")))
    cuts = materialize(cuts, "cuts")

    named = docs.select("*", *[c.alias(f"__leaf_{n}") for c, n in zip(leaf, NAMED, strict=True)])
    chosen = named.join(cuts, reduce(lambda a, b: a & b, [F.col(f"__leaf_{n}") == F.col(f"__{n}") for n in NAMED]))
    place = F.xxhash64(F.lit(seed), F.col("__passes"), F.col(key))
    once_more = (F.col("__rest") > 0) & F.coalesce((place < F.col("__start")) | (place <= F.col("__end")), F.lit(False))
    times = F.col("__passes") + once_more.cast("int")
    rows = chosen.where(times > 0).withColumn("__epoch", F.explode(F.sequence(F.lit(1), times)))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], *([F.col("__epoch").alias(epoch)] if epoch else []),
                       *([F.col("__domain").alias(domain)] if domain else []))


def mixed_sources(spark, folder: str) -> DataFrame:
    """The default mixture: which documents to train on, in which pass, with their place in the tree and size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    return mix_sources(docs, epoch="epoch", domain="domain").select(
        "doc_id", "epoch", "domain", "lang", "source", words(F.col("text")).alias("n_tokens"))
