"""Shared model plumbing: training-only imputation, MLlib pipelines for
binary classifiers, probability extraction and model persistence.

Imputation values are computed from training rows only (one small
aggregate), so held-out and scored rows never leak into the fit. They are
the first stage of every fitted pipeline, so a saved model scores raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.session import join_path
from tallyframe.sources.sinks import warehouse_root
from tallyframe.sources.tables import read_if_exists

SEED = 17


def fill_values(train: DataFrame, numeric: Sequence[str]) -> dict[str, float]:
    """Training means of ``numeric`` (0 for a column without values)."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first()
    return {c: (row[c] if row[c] is not None else 0.0) for c in numeric}


def fill_values_by_fold(rows: DataFrame, numeric: Sequence[str]) -> dict[int, dict[str, float]]:
    """For each value of the column 'fold', the :func:`fill_values` of all other folds, from one pass over the rows."""
    values = [F.col(c).cast("double") for c in numeric]
    totals = rows.groupBy("fold").agg(F.array(*[F.sum(v) for v in values]).alias("sums"),
                                      F.array(*[F.count(v) for v in values]).alias("counts")).orderBy("fold").collect()

    def mean(i: int, fold: int) -> float:
        seen = [(r["sums"][i], r["counts"][i]) for r in totals if r["fold"] != fold and r["counts"][i]]
        return sum(s for s, _ in seen) / sum(n for _, n in seen) if seen else 0.0

    return {r["fold"]: {c: mean(i, r["fold"]) for i, c in enumerate(numeric)} for r in totals}


def imputer(fills: dict[str, float]) -> SQLTransformer:
    """Pipeline stage that turns the filled columns into doubles without null or NaN."""
    names = ", ".join(f"`{c}`" for c in fills)
    filled = ", ".join(f"nanvl(coalesce(cast(`{c}` as double), double('NaN')), double('{value!r}')) as `{c}`"
                       for c, value in fills.items())
    return SQLTransformer(statement=f"SELECT * EXCEPT ({names}), {filled} FROM __THIS__")


def feature_stages(numeric: Sequence[str], categorical: Sequence[str], out: str = "features"):
    stages, encoded = [], []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=[*numeric, *encoded], outputCol=out, handleInvalid="keep"))
    return stages


def fit_classifier(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                   classifier, extra_stages: Sequence = (), fills: dict[str, float] | None = None) -> PipelineModel:
    """Fit imputation, encoding and ``classifier`` on ``train`` (label column 'label').

    ``fills`` are the :func:`fill_values` of ``train``, where already known.
    """
    fills = {c: fills[c] for c in numeric} if fills else fill_values(train, numeric)
    pipeline = Pipeline(stages=[imputer(fills), *feature_stages(numeric, categorical), *extra_stages, classifier])
    return pipeline.fit(train)


def fit_features(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], fills: dict[str, float] | None = None):
    """Fit imputation and encoding only, with ``fills`` as in :func:`fit_classifier`; returns (model, width)."""
    fills = fills or fill_values(train, numeric)
    model = Pipeline(stages=[imputer(fills), *feature_stages(numeric, categorical)]).fit(train)
    return model, vector_width(model.transform(train.limit(1)), "features")


def vector_width(df: DataFrame, column: str) -> int:
    attrs = df.schema[column].metadata.get("ml_attr", {})
    return int(attrs.get("num_attrs", 0))


def vector_names(df: DataFrame, column: str) -> list[str]:
    """Names of the slots of an assembled vector column, in slot order."""
    attrs = df.schema[column].metadata.get("ml_attr", {}).get("attrs", {})
    slots = [a for group in attrs.values() for a in group]
    return [a.get("name", f"slot_{a['idx']}") for a in sorted(slots, key=lambda a: a["idx"])]


def positive_probability(model: PipelineModel, df: DataFrame,
                         keep: Sequence[str], name: str = "pd") -> DataFrame:
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias(name))


def model_path(spark: SparkSession, name: str) -> str:
    return join_path(warehouse_root(spark), "models", name)


def load_model(spark: SparkSession, name: str) -> PipelineModel | None:
    """The saved model ``name``, or None where none is stored."""
    path = model_path(spark, name)
    if read_if_exists(spark, join_path(path, "metadata"), StructType()) is None:
        return None
    return PipelineModel.load(path)


def save_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    path = model_path(spark, name)
    model.write().overwrite().save(path)
    return path
