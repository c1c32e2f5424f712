"""Recovery classifiers on MLlib: weighted logistic regression and boosted trees.

Both candidates are MLlib ``Pipeline`` objects over the training frame's
feature columns, trained on the 'train' side with balanced class weights
and compared on the 'test' side with the five project metrics. The
champion is saved as a ``PipelineModel`` beside a JSON metadata file.
"""

from __future__ import annotations

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import PCA, ElementwiseProduct, Imputer, PCAModel, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from .frame import TrainingFrame
from .metrics import METRIC_COLUMNS, evaluate_scores

LOGISTIC = "logistic_regression"
BOOSTED = "lightgbm"
WEIGHT = "class_weight"


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights per label value: ``n / (2 * n_class)``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The window sees one row for each label.
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(F.col(label).cast("int").alias("label"),
                         F.col("rows").cast("long").alias("rows"),
                         (total / (2.0 * F.col("rows"))).alias("weight"))


def with_class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Attach each row's balanced class weight (a broadcast join on a two-row table)."""
    weights = class_weights(df, label).select(F.col("label").alias("_w_label"),
                                              F.col("weight").alias(WEIGHT))
    return df.join(F.broadcast(weights), df[label] == weights["_w_label"], "inner").drop("_w_label")


# Iterative learners run several jobs per iteration, each as long as its slowest task. Small inputs are
# not spread over many tasks; larger ones fill all cores evenly, in as many rounds of tasks as they need.
LEAST_TRAINING_ROWS = 10_000
TRAINING_ROWS_PER_PARTITION = 200_000


def training_partitions(rows: int, cores: int) -> int:
    """How many equal partitions a training set of ``rows`` rows is persisted in."""
    if rows <= LEAST_TRAINING_ROWS * cores:
        return max(1, -(-rows // LEAST_TRAINING_ROWS))
    return cores * -(-rows // (TRAINING_ROWS_PER_PARTITION * cores))


def sized_for_training(df: DataFrame) -> DataFrame:
    """Persist ``df`` in equal partitions that keep all cores busy."""
    parts = training_partitions(df.count(), df.sparkSession.sparkContext.defaultParallelism)
    return (df.repartition(parts) if parts > 1 else df.coalesce(1)).persist()


def _imputed(features: list[str]) -> list[str]:
    return [f"{c}__imputed" for c in features]


# With fewer rows the penalty alone keeps the regression quick, and turned axes would slow it down.
TURNED_FROM_ROWS = 200_000
# A direction with less than this share of all variance is one in which the features repeat each other.
NO_VARIANCE = 1e-12


class PrincipalAxes(Estimator):
    """Turns the ``_standard`` vectors of ``size`` features to their uncorrelated directions, ``features``.

    Directions without variance are left out: they tell no rows apart.
    """

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def _fit(self, dataset: DataFrame) -> PCAModel:
        pca = PCA(k=self.size, inputCol="_standard", outputCol="features")
        model = pca.fit(dataset)
        used = sum(share > NO_VARIANCE for share in model.explainedVariance)
        return model if used == self.size else pca.setK(max(1, used)).fit(dataset)


def logistic_pipeline(features: list[str], n_train: int) -> Pipeline:
    """Median imputation, standardisation, then L2 logistic regression with weights.

    Many features nearly repeat each other, and then the regression needs hundreds of passes over a
    large table. There it is fitted along their uncorrelated directions instead, which takes a few dozen.
    Turning the axes changes neither the loss nor the penalty, so the model is the same.

    ``regParam = 1 / n_train`` on the mean weighted log loss, the same
    penalty as unit inverse-strength on the summed loss when the balanced
    weights sum to ``n_train``.
    """
    imputer = Imputer(strategy="median", inputCols=features, outputCols=_imputed(features),
                      relativeError=0.001)
    assembler = VectorAssembler(inputCols=_imputed(features), outputCol="_raw_features",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="_scaled", withMean=True,
                            withStd=True)
    # The scaler divides by the sample deviation; this makes it the population's.
    factor = math.sqrt(n_train / (n_train - 1)) if n_train > 1 else 1.0
    turned = n_train >= TURNED_FROM_ROWS
    population = ElementwiseProduct(scalingVec=Vectors.dense([factor] * len(features)),
                                    inputCol="_scaled", outputCol="_standard" if turned else "features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol=WEIGHT,
                            maxIter=2000, regParam=1.0 / max(1, n_train), elasticNetParam=0.0,
                            standardization=False, tol=1e-6, family="binomial")
    axes = [PrincipalAxes(len(features))] if turned else []
    return Pipeline(stages=[imputer, assembler, scaler, population, *axes, lr])


def standard_coefficients(model: PipelineModel) -> list[float]:
    """The coefficient of each standardised feature in a fitted logistic pipeline."""
    *_, axes, regression = model.stages
    found = regression.coefficients.toArray()
    return [float(v) for v in (axes.pc.toArray() @ found if isinstance(axes, PCAModel) else found)]


@dataclass(frozen=True)
class BoostedTreeSettings:
    """Gradient-boosted trees: 300 rounds at rate 0.05, 85% of features per tree.

    Trees grow level by level; depth 4 keeps every tree within 31 leaves.
    """

    rounds: int = 300
    learning_rate: float = 0.05
    max_depth: int = 4
    feature_fraction: str = "0.85"
    seed: int = 42


def boosted_pipeline(features: list[str], settings: BoostedTreeSettings = BoostedTreeSettings()
                     ) -> Pipeline:
    """Balanced gradient-boosted trees on the raw (unscaled) features."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol=WEIGHT,
                        maxIter=settings.rounds, stepSize=settings.learning_rate,
                        maxDepth=settings.max_depth,
                        featureSubsetStrategy=settings.feature_fraction, seed=settings.seed,
                        subsamplingRate=1.0)
    return Pipeline(stages=[assembler, gbt])


def score_column(model: PipelineModel) -> F.Column:
    """P(label = 1) from the probability vector, else the raw margin, else the class."""
    final = model.stages[-1]
    if final.hasParam("probabilityCol"):
        return vector_to_array(F.col(final.getOrDefault("probabilityCol")))[1]
    if final.hasParam("rawPredictionCol"):
        return vector_to_array(F.col(final.getOrDefault("rawPredictionCol")))[1]
    return F.col(final.getOrDefault("predictionCol")).cast("double")


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``model_score``."""
    out = model.transform(df)
    return out.select(*keep, score_column(model).cast("double").alias("model_score"))


@dataclass
class TrainingResult:
    champion_name: str
    champion: PipelineModel
    models: dict[str, PipelineModel]
    metrics: DataFrame
    evaluation: dict[str, dict[str, float]] = field(default_factory=dict)
    train_rows: int = 0
    test_rows: int = 0


def require_two_classes(df: DataFrame, label: str = "label") -> None:
    if df.select(F.count_distinct(label)).first()[0] < 2:
        raise ValueError("the label has a single class; a classifier cannot be trained")


def fit_candidates(frame: TrainingFrame, sided: DataFrame, with_boosted: bool = True,
                   boosted: BoostedTreeSettings = BoostedTreeSettings()) -> TrainingResult:
    """Fit both candidates on the 'train' side, score the 'test' side, pick the champion.

    The champion has the highest held-out average precision; a tie goes to
    the logistic regression. Models are not refitted on all rows.
    """
    spark = sided.sparkSession
    require_two_classes(sided)
    train = sized_for_training(with_class_weights(sided.filter(F.col("side") == "train")))
    test = sided.filter(F.col("side") == "test").persist()
    try:
        n_train, n_test = train.count(), test.count()
        pipelines = {LOGISTIC: logistic_pipeline(frame.features, n_train)}
        if with_boosted:
            pipelines[BOOSTED] = boosted_pipeline(frame.features, boosted)

        def candidate(name: str) -> tuple[PipelineModel, tuple]:
            model = pipelines[name].fit(train)
            scored = predict(model, test, [frame.id_column, "label"])
            m = evaluate_scores(scored, "label", "model_score", frame.id_column).first().asDict()
            return model, (name, n_train, n_test, *[m[c] for c in METRIC_COLUMNS])

        # Each learner runs many short jobs one after another and leaves cores idle between them.
        with ThreadPoolExecutor(max_workers=len(pipelines)) as pool:
            fitted = list(pool.map(candidate, pipelines))
        models = {row[0]: model for model, row in fitted}
        rows = [row for _, row in fitted]
        best = max(rows, key=lambda r: (r[4] if r[4] is not None else -1.0, r[0] == LOGISTIC))
        schema = T.StructType([
            T.StructField("model_name", T.StringType()),
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            *[T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS],
            T.StructField("is_champion", T.BooleanType()),
        ])
        table = spark.createDataFrame([(*r, r[0] == best[0]) for r in rows], schema)
        evaluation = {r[0]: dict(zip(METRIC_COLUMNS, r[3:8])) for r in rows}
        return TrainingResult(best[0], models[best[0]], models, table, evaluation,
                              n_train, n_test)
    finally:
        train.unpersist()
        test.unpersist()


def save_bundle(result: TrainingResult, frame: TrainingFrame, path: str,
                relation_name: str = "mart_model_features") -> None:
    """Save the champion model and its metadata (relation, target, id, features, metrics)."""
    spark = SparkSession.getActiveSession()
    result.champion.write().overwrite().save(f"{path}/model")
    for name, model in result.models.items():
        model.write().overwrite().save(f"{path}/candidates/{name}")
    meta = {
        "relation_name": relation_name,
        "target_column": frame.target_column,
        "id_column": frame.id_column,
        "feature_columns": frame.features,
        "evaluation": result.evaluation,
        "champion_model": result.champion_name,
        "model_id": uuid.uuid4().hex,
    }
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/metadata")


def save_model(bundle: "ModelBundle", path: str) -> None:
    """Save a bundle's model and metadata as they are."""
    spark = SparkSession.getActiveSession()
    bundle.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(bundle.metadata),)], "metadata string").coalesce(1).write \
        .mode("overwrite").text(f"{path}/metadata")


@dataclass
class ModelBundle:
    model: PipelineModel
    metadata: dict

    @property
    def feature_columns(self) -> list[str]:
        return list(self.metadata.get("feature_columns", []))

    @property
    def name(self) -> str:
        return self.metadata.get("champion_model") or "model"

    @property
    def model_id(self) -> str:
        """Tells this training from earlier ones."""
        return self.metadata.get("model_id") or ""


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    model = PipelineModel.load(f"{path}/model")
    text = spark.read.text(f"{path}/metadata").first()[0]
    return ModelBundle(model, json.loads(text))


def bundle_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished bundle (model and metadata) is saved at ``path``."""
    return (path_exists(spark, f"{path}/metadata/_SUCCESS")
            and path_exists(spark, f"{path}/model/metadata"))


def load_candidate(spark: SparkSession, path: str, name: str) -> PipelineModel | None:
    """A candidate saved with the bundle at ``path``, or None when there is none."""
    where = f"{path}/candidates/{name}"
    return PipelineModel.load(where) if path_exists(spark, f"{where}/metadata") else None


def logistic_coefficients(spark: SparkSession, model: PipelineModel, features: list[str]
                          ) -> DataFrame:
    rows = list(zip(features, standard_coefficients(model))) + [("intercept", float(model.stages[-1].intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def tree_importances(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    gbt = model.stages[-1]
    imp = gbt.featureImportances.toArray()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double")
