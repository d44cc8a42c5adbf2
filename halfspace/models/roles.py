"""Cluster players into playing styles using k-means on their standardised rates per 90 minutes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.operators.seasons import PLAYER_POSITION
from halfspace.sources.scratch import materialize

STYLE_RATES = (
    "xt_p90",
    "passes_p90",
    "prog_passes_p90",
    "dribbles_p90",
    "interceptions_p90",
    "tackles_won_p90",
    "clearances_p90",
    "shots_p90",
)


def cluster_roles(scouting: DataFrame, num_roles: int = 6, seed: int = 0) -> DataFrame:
    """Assign each row a ``role_id`` and its ``distance`` to that cluster's centroid. Listed position is not a feature."""
    players = materialize(project(scouting, *PLAYER_POSITION, *STYLE_RATES))
    row_count, *moments = project(
        players, "count(*)", *(f"array(avg({x}), stddev_pop({x}))" for x in STYLE_RATES)
    ).first()
    if not row_count:
        return with_column_exprs(players, role_id="0", distance="0D")

    z_scores = (
        f"({x} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for x, (mean, stddev) in zip(STYLE_RATES, moments)
    )
    points = with_column_exprs(
        players, point=f"array({', '.join(z_scores)})"
    ).withColumn("features", array_to_vector(col("point")))
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_roles,
        seed=seed,
        maxIter=40,
        tol=1e-2,
        solver="row",
        predictionCol="role_id",
    )
    clustered = k_means.fit(points).transform(points)

    indexes = range(len(STYLE_RATES))
    centroids = aggregate(
        clustered,
        ["role_id"],
        centre=f"array({', '.join(f'avg(point[{i}])' for i in indexes)})",
    )
    squared_distance = " + ".join(f"pow(point[{i}] - centre[{i}], 2)" for i in indexes)
    with_centroids = clustered.join(broadcast(centroids), "role_id")
    return project(
        with_centroids,
        *players.columns,
        "role_id",
        distance=f"sqrt({squared_distance})",
    )
