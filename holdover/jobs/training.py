"""Train a quote acceptance model and publish it for running jobs to load."""

from pyspark.sql import DataFrame

from holdover.operators.models import fit_log_odds
from holdover.sources.formats import SparkFormat
from holdover.storage.publishing import Draft

# Quantities up to 8 each get a weight. Larger ones are bucketed by power of two, and negatives share one bucket.
ACCEPTANCE_FEATURES = {
    "channel": "channel",
    "qty": "CASE WHEN qty > 8 THEN 1L << int(ceil(log2(qty))) WHEN qty < 0 THEN -1 ELSE qty END",
    "sku": "sku",
}

MODEL_FORMAT = SparkFormat(
    "parquet", "model_no long, n_trained long, feature string, weight double"
)


def train_and_publish(
    requests: DataFrame, directory: str, model_no: int, at_ms: int
) -> str:
    """Train on the labelled requests that arrived by ``at_ms`` and publish the model atomically.

    Redelivered requests are deduplicated. Returns the model's directory, which is timestamped ``at_ms``.
    """
    labelled = requests.filter(f"arrived_ms <= {at_ms} AND accepted IS NOT NULL")
    examples = labelled.select(
        "request_id", "accepted", *ACCEPTANCE_FEATURES
    ).distinct()
    weights, n_trained = fit_log_odds(examples, ACCEPTANCE_FEATURES, "accepted")
    model = weights.selectExpr(
        f"{model_no}L AS model_no", f"{n_trained}L AS n_trained", "feature", "weight"
    )
    return Draft(model, directory).publish(f"model-{model_no}", at_ms)
