"""All studies of one game, at the cost of that game alone."""

from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from reeltally.functions.numbers import sum_or_zero
from reeltally.keys import GAME_KEY
from reeltally.plans import churn, first_day, models, reconciliation, segments
from reeltally.sources.inputs import Location, OneGame
from reeltally.sources.parallel import run_concurrently
from reeltally.sources.scratch import resolve_output_path
from reeltally.sources.versions import VersionedFolder

# The game that is studied unless another is given.
STUDY_GAME = "450243"

# Each study, and the column whose sum serves as its control total.
STUDIES = {
    segments.engagement_profile: "n",
    segments.segment_cross: "player_count",
    churn.churn_overview: "churned_players",
    churn.churn_balance_study: "n_rows",
    first_day.fdr_overview: "retained",
    first_day.retention_by_player_type: "retained",
    reconciliation.compare_retention: "wide_new_players",
    reconciliation.compare_dau: "daily_returned",
    models.next_day_return_odds: "entries",
}


def single_game_studies(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    game_id: str = STUDY_GAME,
) -> DataFrame:
    """Store nine studies of one game together, and return control totals of what was written.

    They go to ``studies/game-<id>``, where they replace only that game's earlier studies.
    """

    def store(job, folder: str) -> DataFrame:
        name = job.__name__
        rows = job(spark, OneGame(data_dir, game_id))
        rows.write.parquet(f"{folder}/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        return written.agg(
            lit(name).alias("table_name"),
            count_distinct(GAME_KEY).alias("games"),
            count("*").alias("row_count"),
            sum_or_zero(STUDIES[job]).alias("control_sum"),
        )

    path = f"{resolve_output_path(spark, output_dir, 'studies')}/game-{quote(game_id, safe='')}"
    with VersionedFolder(spark, path).publish() as folder:
        totals = run_concurrently(
            spark, [partial(store, job, folder) for job in STUDIES]
        )
    return reduce(DataFrame.union, totals)
