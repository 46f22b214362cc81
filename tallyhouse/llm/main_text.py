"""Main text extraction (boilerplate removal) for web pages, using a decision tree over flattened text blocks.

Features include tag names and the word count and link density of a block, its neighbours and its enclosing groups. Id
and class signals, including misleading ones, are learned from the same labelled pages. The tree is trained with Spark
ML and compiled to a single column expression that is evaluated per page, so inference needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import apply_text_kernel, unique_column_name
from tallyhouse.llm.html_blocks import (
    BLOCKS_SCHEMA,
    BLOCK_METRICS,
    NAME_USES_SCHEMA,
    flatten_pages,
    name_uses,
)
from tallyhouse.sources.scratch import materialize

# Each feature is a (metric, offset) pair, where the offset is relative to the block being classified.
FEATURES = (
    *[(metric, 0) for metric in BLOCK_METRICS],
    *[(metric, offset) for metric in ("words", "link_density") for offset in (-1, 1)],
)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are booleans indicating whether the block is main text."""

    feature: tuple[str, int]
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


@dataclass(frozen=True)
class BlockTree:
    """A decision tree, and the fraction of main text under each id or class name in the training pages."""

    root: Split | bool
    name_rates: dict[str, float]


def fit_block_tree(
    labelled_pages: DataFrame, max_depth: int = 12, max_names: int = 10_000
) -> BlockTree:
    """Train on pages with ``html`` and the texts of their ``main_blocks``. Raise ``ValueError`` if there is no text.

    Only the ``max_names`` most frequent id and class tokens are kept.
    """
    occurrences = labelled_pages.select(
        "main_blocks", F.inline(apply_text_kernel(name_uses, NAME_USES_SCHEMA, "html"))
    )
    main_text_weight = F.sum(
        F.when(
            F.array_contains("main_blocks", F.col("text")), F.col("weight")
        ).otherwise(0.0)
    )
    name_stats = (
        occurrences.groupBy("name")
        .agg(F.sum("weight").alias("uses"), main_text_weight.alias("main"))
        .filter("uses >= 2")
    )
    name_rates = {
        name: round(main / total, 2)
        for name, total, main in name_stats.sort(F.desc("uses")).take(max_names)
    }

    def build_example(block: Column, index: Column) -> Column:
        features = F.array(
            *[_feature_column(F.col("blocks"), index, *feature) for feature in FEATURES]
        )
        is_main = F.coalesce(
            F.array_contains("main_blocks", block["text"]), F.lit(False)
        )
        # Upweight main text, since dropping it is worse than keeping boilerplate.
        weight = (F.sqrt(block["words"]) * F.when(is_main, 2).otherwise(1)).alias(
            "weight"
        )
        return F.struct(
            features.alias("features"), is_main.cast("double").alias("label"), weight
        )

    pages = labelled_pages.select("main_blocks", _blocks(name_rates).alias("blocks"))
    examples = materialize(pages.select(F.inline(F.transform("blocks", build_example))))
    if examples.isEmpty():
        raise ValueError("the labelled pages have no text to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=10,
        weightCol="weight",
        impurity="entropy",
    )
    model = classifier.fit(examples.withColumn("features", array_to_vector("features")))
    return BlockTree(_tree_from_java(model._java_obj.rootNode()), name_rates)


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Add a ``text`` column with the main text extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and main blocks are joined with a single
    space in page order. Null or empty pages, and pages with no main block, produce an empty string. Malformed markup is
    parsed on a best-effort basis. Rows are processed independently, including duplicates, and empty input returns no
    rows. Other columns are preserved, but an existing ``text`` column is overwritten.
    """
    blocks_col = unique_column_name(pages, "_blocks")
    main_blocks = F.filter(
        blocks_col,
        lambda _, index: _tree_to_column(tree.root, F.col(blocks_col), index),
    )
    flattened = pages.withColumn(blocks_col, _blocks(tree.name_rates))
    return flattened.withColumn("text", F.array_join(main_blocks["text"], " ")).drop(
        blocks_col
    )


def _blocks(name_rates: dict[str, float]) -> Column:
    return apply_text_kernel(partial(flatten_pages, name_rates), BLOCKS_SCHEMA, "html")


def _feature_column(blocks: Column, index: Column, metric: str, offset: int) -> Column:
    return F.coalesce(F.get(blocks, index + offset)[metric], F.lit(0.0))


def _tree_to_column(tree: Split | bool, blocks: Column, index: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    left, right = (
        _tree_to_column(branch, blocks, index) for branch in (tree.at_most, tree.above)
    )
    return F.when(
        _feature_column(blocks, index, *tree.feature) <= tree.threshold, left
    ).otherwise(right)


def _tree_from_java(node: JavaObject) -> Split | bool:
    if node.numDescendants() == 0:
        return node.prediction() == 1
    branches = _tree_from_java(node.leftChild()), _tree_from_java(node.rightChild())
    return Split(
        FEATURES[node.split().featureIndex()], node.split().threshold(), *branches
    )
