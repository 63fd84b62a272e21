"""Mix the sources of a corpus to target weights within a token budget.

Sources are the leaves of a tree such as domain, language, source. The budget goes down the tree: siblings
share their parent's tokens by weight, and what a sibling can't fill goes to the others first. Only when a whole
family is short does the rest go to its parent's siblings. A leaf with fewer tokens than its share is repeated,
up to a number of epochs; each epoch is a new seeded order of its documents, of which the last gives only a prefix.

Only DataFrame functions are used. No leaf is ever sorted as a whole: the end of a prefix is found by adding up
tokens over ten bits of the order at a time, and only documents that agree in thirty bits are put in a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitwall.llm.stored import stored

#: Bits of the seeded order looked at in each step, and the number of steps.
DIGIT_BITS, STEPS = 10, 3
ORDER_BITS = DIGIT_BITS * STEPS

#: A source is repeated at most so many times.
MAX_EPOCHS = 4

#: Domains to which sources are dealt by the number in their name, and the weights of domains and languages.
#: Nodes without a weight have weight 1 among their siblings.
DOMAINS = ("web", "reference", "books", "forums")
WEIGHTS = {
    ("web",): 0.4, ("reference",): 0.25, ("books",): 0.25, ("forums",): 0.1,
    **{(domain, lang): weight for domain in DOMAINS
       for lang, weight in {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}.items()},
}


def _node(levels: Sequence[Column]) -> Column:
    """A text that names a node by its path; null is a name of its own."""
    return F.to_json(F.array(*[F.to_json(F.array(level.cast("string"))) for level in levels]), {"ignoreNullFields": "false"})


def share_budget(leaves: DataFrame, depth: int, weights: Mapping[tuple[str, ...], float], budget: Column) -> DataFrame:
    """Tokens that each leaf gets: the columns of ``leaves`` and ``quota``.

    ``leaves`` has a path in ``node_1`` to ``node_<depth>`` and its ``capacity`` in tokens. A leaf below a node of
    weight zero gets nothing.
    """
    spark = leaves.sparkSession
    given = spark.createDataFrame([(list(path), float(weight)) for path, weight in weights.items()], "path array<string>, weight double")
    given = given.select(F.to_json(F.transform("path", lambda x: F.to_json(F.array(x)))).alias("node"), "weight")
    for level in range(1, depth + 1):
        own = given.select(F.col("node").alias(f"node_{level}"), F.col("weight").alias(f"weight_{level}"))
        leaves = leaves.join(own, f"node_{level}", "left").fillna(1.0, f"weight_{level}")
        leaves = leaves.withColumn("capacity", F.when(F.col(f"weight_{level}") > 0, F.col("capacity")).otherwise(0.0))
    parents = leaves.select(F.lit("all").alias("node_0")).distinct().withColumn("quota", budget.cast("double"))
    for level in range(1, depth + 1):
        above = F.lit("all") if level == 1 else F.first(f"node_{level - 1}")
        nodes = leaves.groupBy(f"node_{level}").agg(
            F.sum("capacity").alias("capacity"), F.first(f"weight_{level}").alias("weight"), above.alias(f"node_{level - 1}"))
        nodes = nodes.join(parents.withColumnRenamed("quota", "shared"), f"node_{level - 1}")
        # Fill siblings in the order in which they run full. The tokens per weight left for the others rise until the
        # first that doesn't run full, so their maximum is what those get.
        siblings = W.partitionBy(f"node_{level - 1}")
        order = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), f"node_{level}")
        full_before = F.coalesce(F.sum("capacity").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
        weight_left = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.try_divide(F.col("shared") - full_before, weight_left))
        nodes = nodes.withColumn("rate", F.coalesce(F.max("rate").over(siblings), F.lit(0.0)))
        parents = nodes.select(f"node_{level}", F.least("capacity", F.col("weight") * F.col("rate")).alias("quota"))
    return leaves.join(parents, f"node_{depth}")


def mix(docs: DataFrame, levels: Sequence[Column], weights: Mapping[tuple[str, ...], float], budget_share: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of the mixture: the rows of ``docs`` with ``epoch`` (from 0) and ``n_tokens``, repeated per epoch.

    ``levels`` are the tree's levels from the top, ``weights`` maps paths to weights among siblings. The budget is
    ``budget_share`` times the tokens of ``docs``; a token is a run of characters without white space. A document
    enters if it fits into what is left of its leaf's share in the seeded order; it is never cut.

    Null in a level is a node of its own. Null and empty texts have no token and come along with their place in the
    order. Rows that share an id are taken or left by the same rule, each counting its own tokens. An empty table
    gives an empty result; columns named ``epoch`` and ``n_tokens`` are replaced.
    """
    depth = len(levels)
    paths = {f"node_{k}": _node(levels[:k]) for k in range(1, depth + 1)}
    n_tokens = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")
    leaf = F.col(f"node_{depth}")
    sizes = stored(docs.select(F.col(id_col).alias("id"), n_tokens.alias("n_tokens"), *[c.alias(n) for n, c in paths.items()]), "mixing-sizes")
    leaves = sizes.groupBy(*paths).agg(F.sum("n_tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    shares = share_budget(leaves, depth, weights, F.lit(budget_share * total))
    epochs = F.coalesce(F.floor(F.try_divide(F.col("quota") + 0.5, F.col("tokens"))), F.lit(0))
    ends = stored(
        shares.select(leaf.alias("leaf"), epochs.alias("whole"), F.greatest(F.lit(0.0), F.col("quota") + 0.5 - epochs * F.col("tokens")).alias("room"),
                      (F.col("quota") > 0).alias("used"), F.lit(0).cast("long").alias("end")), "mixing-shares")

    def order(doc_id: str) -> Column:
        """Place of a document in the last epoch's order."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("whole"), F.col(doc_id)), 64 - ORDER_BITS)

    placed = sizes.select("id", "n_tokens", leaf.alias("leaf"))
    for step in range(1, STEPS + 1):
        low = ORDER_BITS - step * DIGIT_BITS
        # Tokens by the next digit, among the documents that share the digits found so far.
        open_rows = placed.join(ends, "leaf").where(F.shiftright(order("id"), low + DIGIT_BITS) == F.col("end"))
        digits = open_rows.groupBy("leaf", F.shiftright(order("id"), low).alias("digit")).agg(
            F.sum("n_tokens").alias("n"), F.first("room").alias("limit"))
        upto = F.sum("n").over(W.partitionBy("leaf").orderBy("digit"))
        crossing = digits.withColumn("upto", upto).where("upto > limit").groupBy("leaf").agg(
            F.min("digit").alias("digit"), F.min(F.col("upto") - F.col("n")).alias("before"))
        # Without a crossing all open documents fit: the end lies behind them, where no document is open any more.
        past = F.shiftleft(F.col("end") + 1, DIGIT_BITS)
        ends = stored(
            ends.join(crossing, "leaf", "left").select(
                "leaf", "whole", "used", F.coalesce("digit", past).alias("end"),
                (F.col("room") - F.coalesce("before", F.lit(0))).alias("room")), "mixing-ends")
    last = placed.join(ends, "leaf").where(order("id") == F.col("end"))
    fits = F.sum("n_tokens").over(W.partitionBy("leaf").orderBy("id").rangeBetween(W.unboundedPreceding, 0)) <= F.col("room")
    fitting = last.withColumn("fits", fits).where("fits").select(F.col("id").alias("__fitting")).distinct()

    columns = [c for c in docs.columns if c.lower() not in ("epoch", "n_tokens")]
    named = ends.select(*[F.col(c).alias(f"__{c}") for c in ends.columns])
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("__whole"), F.col(id_col)), 64 - ORDER_BITS)
    taken = docs.withColumn("__path", _node(levels)).join(named, F.col("__path") == F.col("__leaf"))
    taken = taken.join(fitting, F.col(id_col) == F.col("__fitting"), "left")
    partly = (place < F.col("__end")) | ((place == F.col("__end")) & F.col("__fitting").isNotNull())
    copies = F.when(F.col("__used"), F.col("__whole").cast("int") + F.coalesce(partly, F.lit(False)).cast("int")).otherwise(0)
    return taken.where(copies > 0).select(*columns, n_tokens.alias("n_tokens"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch"))


def corpus_levels() -> list[Column]:
    """Domain, language and source of a row of the documents table."""
    number = F.coalesce(F.regexp_extract("source", r"(\d+)$", 1).try_cast("int"), F.lit(0))
    return [F.element_at(F.array(*map(F.lit, DOMAINS)), number % len(DOMAINS) + 1), F.col("lang"), F.col("source")]


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to the target weights of domains and languages, with as many tokens as the corpus has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(docs, corpus_levels(), WEIGHTS).select("doc_id", corpus_levels()[0].alias("domain"), "lang", "source", "epoch", "n_tokens")
