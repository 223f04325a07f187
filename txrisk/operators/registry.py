"""Model registry lookups and linear scoring with stored weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"
DEFAULT_MODEL_NAME = "risk_classifier"


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per model name, the row whose version is greatest as an integer."""
    best = F.max_by(
        F.struct("version", "model_uri"), F.col("version").cast("long")
    )
    return versions.groupBy("model_name").agg(best.alias("b")).select(
        "model_name", F.col("b.version").alias("version"), F.col("b.model_uri").alias("model_uri")
    )


def resolve(versions: DataFrame, model_uri: str | None = None) -> DataFrame:
    """An explicit URI's registry row (error when unknown), else the latest per name."""
    if model_uri is None:
        return latest_versions(versions)
    row = versions.where(F.col("model_uri") == model_uri).select("model_name", "version", "model_uri")
    if not row.limit(1).collect():
        raise LookupError(f"model {model_uri!r} is not in the registry")
    return row.dropDuplicates(["model_uri"])


def default_model_uri(versions: DataFrame, model_name: str = DEFAULT_MODEL_NAME) -> str:
    """URI of the highest integer version of ``model_name``."""
    rows = latest_versions(versions.where(F.col("model_name") == model_name)).collect()
    if not rows:
        raise LookupError(f"no registered versions of {model_name!r}")
    return rows[0]["model_uri"]


def model_weights(terms: DataFrame, model_uri: str) -> dict[str, float]:
    """The stored weights of one model (a few hundred rows at most)."""
    rows = terms.where(F.col("model_uri") == model_uri).select("term", "weight").distinct().collect()
    if not rows:
        raise LookupError(f"model {model_uri!r} has no stored terms")
    return {r["term"]: float(r["weight"]) for r in rows}


def linear_score(weights: dict[str, float], features: dict[str, Column]) -> Column:
    """Intercept plus the weighted encoded features the model knows.

    Terms missing from ``features`` contribute 0; features the model lacks
    are ignored.
    """
    score = F.lit(float(weights.get(INTERCEPT, 0.0)))
    for name, w in weights.items():
        if name != INTERCEPT and name in features:
            score = score + F.lit(w) * features[name]
    return score


def logistic(score: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
