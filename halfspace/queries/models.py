"""Model queries. The ML models train on 80% of the matches or players and score the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from halfspace.models.chances import expected_goals, pass_completion
from halfspace.models.expected_points import expected_points
from halfspace.models.positions import infer_positions
from halfspace.models.ratings import rate_teams
from halfspace.models.results import predict_results
from halfspace.models.roles import cluster_roles
from halfspace.models.similarity import similar_anywhere, similar_in_season
from halfspace.models.threat_grids import fit_threat_grids
from halfspace.operators.percentiles import compute_global_percentiles
from halfspace.queries.tables import Tables


def match_expected_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute win, draw and loss probabilities and both teams' expected points from each match's shots."""
    return expected_points(Tables(spark, folder).shots)


def fit_season_xt_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an expected threat (xT) grid per season, as an alternative to the fixed grid."""
    catalog = Tables(spark, folder)
    return fit_threat_grids(
        catalog.raw("events"), catalog.raw("shots"), catalog.calendar
    )


def opponent_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate each team's attack and defence by expected goals (xG), adjusted for opponent strength."""
    return rate_teams(Tables(spark, folder).team_matches)


def similar_players(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find each scouting-eligible player's ``k`` nearest neighbours within the same position and season."""
    return similar_in_season(Tables(spark, folder).scouting, k)


def approx_similar_players(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find each scouting-eligible player's approximate nearest neighbours across all competitions and seasons."""
    return similar_anywhere(
        compute_global_percentiles(Tables(spark, folder).scouted), k
    )


def learn_expected_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Train an xG model and predict each shot's goal probability, including shots with no xG in the feed."""
    return expected_goals(Tables(spark, folder).shots)


def learn_pass_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each pass's completion probability, so that accuracy can be evaluated relative to difficulty."""
    return pass_completion(Tables(spark, folder).raw("events"))


def cluster_player_roles(spark: SparkSession, folder: str, roles: int = 6) -> DataFrame:
    """Cluster scouting-eligible players from all seasons by playing style."""
    return cluster_roles(Tables(spark, folder).scouted, roles)


def predict_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Predict home win, draw and away win probabilities from both teams' earlier matches in the season."""
    return predict_results(Tables(spark, folder).team_matches)


def infer_missing_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each player's position from their actions, including players with no listed position."""
    catalog = Tables(spark, folder)
    return infer_positions(catalog.identities, catalog.raw("events"), catalog.calendar)
