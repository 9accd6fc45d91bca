"""K-means segmentation of phones by data usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import integer_divide
from linemill.operators.ordered import add_row_numbers
from linemill.scratch import checkpoint

USAGE_LEVEL_COLUMNS = ("up_level", "down_level")

Centroid = Sequence[float]


def compute_usage_levels(records: DataFrame) -> DataFrame:
    """Return each phone's mean ``ln(1 + bytes)`` for upload and download, treating negative byte counts as 0."""

    def mean_log_bytes(bytes_col: str) -> Column:
        return F.avg(F.log1p(F.greatest(bytes_col, F.lit(0))))

    return records.groupBy("phone").agg(
        mean_log_bytes("up_flow").alias("up_level"),
        mean_log_bytes("down_flow").alias("down_level"),
    )


def segment_phones(
    records: DataFrame, n_segments: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each phone with its usage levels and its k-means ``segment``.

    Clusters are initialized from download-level quantiles, so the result is deterministic and never worse than that
    baseline. MLlib's k-means does not accept initial centroids, so it guarantees neither. Iteration stops when the
    fraction of phones closer to another segment's centroid than to their own is at most ``tolerance``.
    """
    phones = checkpoint(compute_usage_levels(records))
    n_phones = phones.count()
    if not n_phones:
        return phones.withColumn("segment", F.lit(0))
    ranked = add_row_numbers(phones, [], ["down_level", "phone"])
    centroids, _ = _update_centroids(
        ranked, integer_divide((F.col("position") - 1) * n_segments, n_phones)
    )
    segment = _nearest_centroid(centroids)
    centroids, _ = _update_centroids(phones, segment)
    while True:
        next_segment = _nearest_centroid(centroids)
        centroids, n_reassigned = _update_centroids(
            phones, next_segment, before=segment
        )
        if n_reassigned <= tolerance * n_phones:
            return phones.withColumn("segment", segment)
        segment = next_segment


def _update_centroids(
    phones: DataFrame, segment: Column, before: Column | None = None
) -> tuple[list[Centroid], int]:
    """Compute each non-empty segment's centroid and the number of phones reassigned since ``before``, in one pass."""
    is_reassigned = F.lit(False) if before is None else F.col("segment") != before
    segment_stats = (
        phones.withColumn("segment", segment)
        .groupBy("segment")
        .agg(
            F.array(*[F.avg(col_name) for col_name in USAGE_LEVEL_COLUMNS]).alias(
                "mean"
            ),
            F.count_if(is_reassigned).alias("n_moved"),
        )
        .collect()
    )
    return [row.mean for row in sorted(segment_stats)], sum(
        row.n_moved for row in segment_stats
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    squared_distances = F.array(
        *[
            sum(
                (F.col(col_name) - value) ** 2
                for col_name, value in zip(USAGE_LEVEL_COLUMNS, centroid)
            )
            for centroid in centroids
        ]
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
