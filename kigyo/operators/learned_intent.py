"""A learned intent score: logistic regression on the intent features, with won deals as labels.

Training is time-split so the label is never visible in the features: features
are computed as of ``train_as_of`` and a company is positive when it wins a deal
in the ``horizon_days`` that follow.  The fitted model then scores every master
company from its features as of ``as_of``.  Training and scoring run on Spark
ML, so both are distributed; held-out evaluation uses a deterministic hash
split by company.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.functions.timeutil import as_date, day_start_lit
from kigyo.operators.features import FEATURE_COLUMNS
from kigyo.operators.intent import intent_features

MODEL_FEATURES = FEATURE_COLUMNS + ["employee_growth_rate"]


@dataclass
class LearnedIntent:
    model: PipelineModel
    scores: DataFrame
    holdout_auc: float | None
    train_rows: int


def won_labels(deals: DataFrame, start: _dt.date, horizon_days: int) -> DataFrame:
    """1 for companies that win a deal closed in (start, start + horizon]."""
    lo = day_start_lit(start, days_back=-1)
    hi = day_start_lit(start, days_back=-(horizon_days + 1))
    won = deals.filter((F.col("stage") == "won") & (F.col("closed_at") >= lo) & (F.col("closed_at") < hi))
    return won.select("company_id").distinct().withColumn("label", F.lit(1.0))


def _holdout(df: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64("company_id"), F.lit(1000)) < F.lit(int(share * 1000))
    return df.filter(~bucket), df.filter(bucket)


def pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def train_learned_intent(
    training: DataFrame, model_path: str, holdout_share: float = 0.2
) -> tuple[PipelineModel, float | None, int]:
    """Fit on ``training`` (company_id, model features, label); AUC on the held-out companies.

    Raises ``ValueError`` when there is no company to learn from.

    The fitted model is saved to ``model_path`` and used as reloaded: the saved
    model is what later scoring runs use, and it carries no training summary
    tied to the training session.
    """
    train, test = _holdout(training, holdout_share)
    if train.isEmpty():
        raise ValueError("the learned intent score needs at least one company to learn from")
    pipeline().fit(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
            model.transform(test)
        )
    return model, auc, train.count()


def learned_intent(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    deals: DataFrame,
    model_path: str,
    as_of: str | _dt.date = "2024-06-30",
    horizon_days: int = 90,
) -> LearnedIntent:
    """Train on features as of (as_of - horizon) with the following horizon's wins; score as of as_of."""
    d = as_date(as_of)
    train_as_of = d - _dt.timedelta(days=horizon_days)
    feats = intent_features(companies, activities, headcounts, train_as_of)
    labels = won_labels(deals, train_as_of, horizon_days)
    training = feats.join(labels, "company_id", "left").fillna(0.0, subset=["label"])
    model, auc, n = train_learned_intent(training, model_path)
    current = intent_features(companies, activities, headcounts, d)
    scored = model.transform(current).select(
        "company_id",
        F.lit(d).alias("score_date"),
        F.round(vector_to_array("probability")[1], 6).alias("learned_score"),
        F.lit(f"logreg-{train_as_of.isoformat()}").alias("model_version"),
    )
    return LearnedIntent(model, scored, auc, n)
