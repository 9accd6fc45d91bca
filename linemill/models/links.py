"""Link prediction on the friend graph."""

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.graph.links import undirected_links
from linemill.graph.suggestions import (
    SCORE_COLUMNS,
    CLOSENESS_SCALE,
    TwoSteps,
    exclude_existing_links,
)
from linemill.models.logistic import ProbabilityModel
from linemill.operators.joins import lookup_join
from linemill.operators.ordered import descending_key
from linemill.operators.ranking import top_per_group
from linemill.scratch import checkpoint

FEATURE_COLUMNS = ["shared", "closeness", "lists_back"]
# Features are quantized to this step so that identical examples can be aggregated into one weighted row.
FEATURE_QUANTIZATION_STEP = 0.01


def train_test_split_links(
    links: DataFrame, one_in: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split links deterministically into training and held-out sets, holding out about one in ``one_in``."""
    is_held_out = (
        F.pmod(F.xxhash64("person", "friend", F.lit(seed)), F.lit(one_in)) == 0
    )
    return links.filter(~is_held_out), links.filter(is_held_out)


def fit_link_model(links: DataFrame) -> ProbabilityModel:
    """Hold out 10% of the links and fit a model to separate them from the remaining graph's other candidates."""
    # Constrain coefficients to be non-negative, so more evidence never lowers a candidate's score.
    return ProbabilityModel.fit(
        _assemble_features(
            count_training_examples(*train_test_split_links(links, one_in=10))
        ),
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURE_COLUMNS), [0.0] * len(FEATURE_COLUMNS)
        ),
    )


def count_training_examples(
    train_links: DataFrame, held_out_links: DataFrame
) -> DataFrame:
    """Count candidates by ``FEATURE_COLUMNS`` and ``label``, which is true for held-out links.

    A candidate shares a neighbour with the person or has a reverse link to them. All candidates are counted, though
    most pairs are never materialized: each candidate reachable from a ``circle`` counts as a negative example for all
    of its members, and that count is then subtracted for the pairs that have additional evidence.
    """
    paths = TwoSteps.of(checkpoint(undirected_links(train_links)))
    self_links = paths.members.select("person", F.col("person").alias("friend"))
    flagged_dfs = [
        _flag_candidates(held_out_links, "label"),
        _flag_candidates(
            train_links.select("person", "friend").union(self_links), "is_known"
        ),
    ]
    pairs = checkpoint(
        paths.evidence(
            _union_by_name(_reverse_link_candidates(train_links), *flagged_dfs)
        )
    )
    is_candidate = F.col("is_known").isNull() & (
        (F.col("n_via") > 0) | F.col("lists_back")
    )
    circle_sizes = checkpoint(paths.members.groupBy("circle").count())
    examples = _union_by_name(
        pairs.filter(is_candidate).select(
            *SCORE_COLUMNS, "lists_back", "label", F.lit(1).alias("count")
        ),
        lookup_join(paths.reach, circle_sizes, ["circle"]).select(
            *SCORE_COLUMNS, "count"
        ),
        pairs.filter(F.col("spared").isNotNull()).select(
            "spared.*", F.lit(-1).alias("count")
        ),
    )
    grouped = (
        _with_signals(examples)
        .fillna(False, ["label"])
        .groupBy(*FEATURE_COLUMNS, "label")
    )
    return grouped.agg(F.sum("count").alias("count")).filter(F.col("count") > 0)


def predict_links(model: ProbabilityModel, links: DataFrame, k: int = 5) -> DataFrame:
    """Return each person's top ``k`` predicted links, with the supporting evidence and the model's ``score``.

    Candidates share a neighbour with the person (``n_shared``) or have a reverse link to them (``lists_back``).
    """

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return model.score(_assemble_features(_with_signals(pairs)))

    paths = TwoSteps.of(checkpoint(undirected_links(links)))
    order_by = [-F.col("score"), descending_key("n_via"), "candidate"]
    scored_reach = checkpoint(
        score_pairs(paths.reach.withColumn("lists_back", F.lit(False)))
    )
    pairs = exclude_existing_links(
        paths.contenders(
            scored_reach, order_by, k, also=_reverse_link_candidates(links)
        ),
        links,
    )
    top_candidates = top_per_group(score_pairs(pairs), ["person"], order_by, k)
    return top_candidates.select(
        "person",
        "position",
        "candidate",
        F.col("n_via").alias("n_shared"),
        "lists_back",
        "score",
    )


def _flag_candidates(links: DataFrame, flag_col: str) -> DataFrame:
    return links.select(
        "person", F.col("friend").alias("candidate"), F.lit(True).alias(flag_col)
    )


def _reverse_link_candidates(links: DataFrame) -> DataFrame:
    return _flag_candidates(
        links.select(F.col("friend").alias("person"), F.col("person").alias("friend")),
        "lists_back",
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _with_signals(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "shared": _discretize(F.log1p("n_via")),
            "closeness": _discretize(F.sqrt(F.col("closeness") / CLOSENESS_SCALE)),
            "lists_back": F.coalesce("lists_back", F.lit(False)),
        }
    )


def _discretize(feature: Column) -> Column:
    return F.floor(feature / FEATURE_QUANTIZATION_STEP) * FEATURE_QUANTIZATION_STEP


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(
        df
    )
