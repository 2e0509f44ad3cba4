"""Streaming jobs that score a fact stream with models that are updated while the stream runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.jobs.training import ACCEPTANCE_FEATURES, MODEL_FORMAT
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.models import score, sum_feature_weights
from holdover.schedule import Schedule
from holdover.sources.directories import directory_history, version_files
from holdover.sources.tables import Tables
from holdover.streaming.batches import Batch
from holdover.streaming.feeds import Feeds, StreamJob
from holdover.streaming.state import PreparedVersions, Versions

# Features used by the models supplied through feeds of kind "weights".
SUPPLIED_FEATURES = {"channel": "channel", "sku": "sku"}

# Clip log odds to this limit so that probabilities stay distinct from 0 and 1 in double precision.
MAX_LOG_ODDS = 30


class SuppliedModelScores(StreamJob):
    """Scores each request with the active model version of every feed of kind ``weights``."""

    columns = ("request_id", "arrived_ms", "channel", "sku")
    kinds = ("weights",)
    unique_by = ("request_id", "feed_id")

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._models = PreparedVersions(self.table("models"), self._weights)
        self._output = self.table(
            "scores",
            "request_id long, model_feed_id long, version long, n_weights long, score double",
        )

    def receive(self, df: DataFrame, clocks: Feeds) -> DataFrame:
        """Fan out each request to one row per model feed, so that it waits for each feed independently."""
        return self.history(clocks, "weights").for_each_feed(df)

    def process(self, batch: Batch) -> None:
        history = self.history(batch.clocks, "weights")
        weights = self._models.between(history, batch.first_ms, batch.last_ms)
        requests = history.in_force(batch.rows)
        scored_df = score(
            history, requests, weights, SUPPLIED_FEATURES, fact_id="request_id"
        ).selectExpr(
            "request_id",
            "feed_id AS model_feed_id",
            "version",
            "n_weights",
            "if(n_weights = 0, NULL, 1 / (1 + exp(-z))) AS score",
        )
        batch.commit(self._output, scored_df)

    def result(self) -> DataFrame:
        return self._output.read()

    def _weights(self, history: History, versions: Versions) -> DataFrame:
        return sum_feature_weights(
            history.snapshots(self.tables.read("weight_rows"), only=versions)
        )


class AcceptanceScores(StreamJob):
    """Scores each request with the latest model served from a directory before the request arrived.

    Models are published by :func:`holdover.jobs.training.train_and_publish`. The directory is
    listed on every batch. Requests that predate the first model are not scored.
    """

    columns = ("request_id", "arrived_ms", "channel", "qty", "sku")

    def __init__(
        self, tables: Tables, folder: str, model_directory: str, schedule: Schedule
    ):
        super().__init__(tables, folder)
        self._model_directory = model_directory
        self._schedule = schedule
        self._output = self.table(
            "scores",
            "request_id long, model_no long, n_trained long, probability double",
        )

    def mark_due(self, df: DataFrame, clocks: Feeds) -> DataFrame:
        """Mark every request as due, since it only needs a model that predates its arrival."""
        return df.withColumn("is_due", F.lit(True))

    def process(self, batch: Batch) -> None:
        history = directory_history(
            self.spark, self._model_directory, self._schedule
        ).pinned()
        models = MODEL_FORMAT.read(version_files(history), keep=VERSION_KEY)
        model_metadata = models.filter("feature = 'bias'").select(
            *VERSION_KEY, "model_no", "n_trained"
        )
        requests = history.served_at(
            history.for_each_feed(batch.rows), "arrived_ms - 1"
        )
        requests = history.join_per_version(requests, model_metadata)
        scored_df = score(
            history,
            requests,
            sum_feature_weights(models),
            ACCEPTANCE_FEATURES,
            fact_id="request_id",
        )
        probability_expr = f"1 / (1 + exp(-greatest(-{MAX_LOG_ODDS}, least({MAX_LOG_ODDS}, z)))) AS probability"
        batch.commit(
            self._output,
            scored_df.selectExpr(
                "request_id", "model_no", "n_trained", probability_expr
            ),
        )

    def result(self) -> DataFrame:
        return self._output.read()
