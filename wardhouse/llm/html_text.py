"""Extract the main text of web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is parsed into a flat list of text blocks. A decision tree classifies each block as content or boilerplate
from its enclosing markup and the word counts and link densities of the block and its two neighbours. Extraction
requires no shuffle.
"""

import csv
from collections import defaultdict
from dataclasses import dataclass
from importlib.resources import files
from typing import Self

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from wardhouse.llm.frames import limit_arrow_batch_size, empty_if_null, temp_column_name
from wardhouse.llm.html_blocks import Zone, parse_text_blocks

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "zone",
)

_COUNTS = ("words", "linked_words", "heading", "zone")
_COUNT_FIELDS = ", ".join(f"{name} int" for name in _COUNTS)


@dataclass(frozen=True)
class SplitNode:
    """An internal node of the decision tree. Leaves are booleans indicating whether the block is main content."""

    feature: str
    threshold: float
    at_most: Self | bool
    above: Self | bool


Tree = SplitNode | bool


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the hand-labelled blocks of a few typical page layouts as training data for ``fit_block_tree``."""
    blocks_by_page = defaultdict(list)
    for row in csv.DictReader(
        (files(__package__) / "labelled_blocks.csv").read_text().splitlines()
    ):
        row["zone"] = Zone[row["zone"]]
        blocks_by_page[row["page"]].append(
            [int(row[name]) for name in (*_COUNTS, "main")]
        )
    rows = [(blocks,) for blocks in blocks_by_page.values()]
    return spark.createDataFrame(
        rows, f"blocks array<struct<{_COUNT_FIELDS}, main int>>"
    ).coalesce(1)


def fit_block_tree(pages: DataFrame, max_depth: int = 8) -> Tree:
    """Train the tree on pages whose ``blocks`` (see ``page_blocks``) have an additional ``main`` label of 0 or 1."""
    blocks_df = pages.select("blocks", posexplode("blocks").alias("at", "block"))
    features = _build_block_features(col("blocks"), col("at"))
    feature_vector = array_to_vector(
        array(*(features[name].cast("double") for name in FEATURES))
    )
    training_df = blocks_df.select(
        feature_vector.alias("features"), col("block.main").alias("label")
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        impurity="entropy",
        seed=0,
    )
    return _convert_spark_tree(classifier.fit(training_df)._java_obj.rootNode())


def page_blocks(html: Column) -> Column:
    """Parse non-null HTML into an array of blocks: ``text``, ``words``, ``linked_words``, ``heading`` and ``zone``."""
    block_type = pa.struct(
        [("text", pa.string()), *((name, pa.int32()) for name in _COUNTS)]
    )

    @arrow_udf(f"array<struct<text string, {_COUNT_FIELDS}>>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_text_blocks(page) for page in pages.to_pylist()],
            pa.list_(block_type),
        )

    return parse_pages(html)


def extract_text(
    pages: DataFrame, tree: Tree, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add a text column with the blocks that ``tree`` classifies as content, one per line in document order.

    The text is empty for null or empty HTML and for pages with no such blocks. Unclosed and stray tags are tolerated.
    """
    limit_arrow_batch_size(pages.sparkSession)
    blocks_col = temp_column_name()
    content_blocks = F.filter(
        blocks_col,
        lambda _, index: _predict_is_content(
            tree, _build_block_features(col(blocks_col), index)
        ),
    )
    parsed_df = pages.withColumn(blocks_col, page_blocks(empty_if_null(html_col)))
    return parsed_df.withColumn(
        output_col, array_join(content_blocks["text"], "\n")
    ).drop(blocks_col)


def _build_block_features(blocks: Column, index: Column) -> dict[str, Column]:
    features = {name: get(blocks, index)[name] for name in ("heading", "zone")}
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        block = get(blocks, index + offset)
        features[f"{prefix}words"] = coalesce(block["words"], lit(0))
        features[f"{prefix}link_density"] = coalesce(
            try_divide(block["linked_words"], block["words"]), lit(0.0)
        )
    return features


def _convert_spark_tree(node: JavaObject) -> Tree:
    if node.numDescendants() == 0:
        return node.prediction() == 1
    split = node.split()
    return SplitNode(
        FEATURES[split.featureIndex()],
        split.threshold(),
        _convert_spark_tree(node.leftChild()),
        _convert_spark_tree(node.rightChild()),
    )


def _predict_is_content(tree: Tree, features: dict[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    split_condition = features[tree.feature] <= tree.threshold
    return when(split_condition, _predict_is_content(tree.at_most, features)).otherwise(
        _predict_is_content(tree.above, features)
    )
