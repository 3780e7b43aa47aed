"""Hit classifier and rating regressor: training frames, encoder pipeline, bundles, scoring.

One encoder serves training and scoring: rows are reduced to numeric inputs
and name tokens (:func:`reelkit.operators.features.request_columns`), the
tokens become sparse flags through a fixed-vocabulary ``CountVectorizerModel``
and a ``VectorAssembler`` appends the numbers. Only the vocabulary (a few
hundred names) and the one-row thresholds reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions import cast_list, pipe_list, runtime_number, title_year
from reelkit.operators import features as fe
from reelkit.operators.catalog import enriched_latest
from reelkit.sources import write_table

# Settings of the reference models, and light settings for quick runs.
CLASSIFIER_REFERENCE = dict(maxIter=1000, stepSize=0.05, maxDepth=9, subsamplingRate=0.8,
                            featureSubsetStrategy="sqrt", seed=42)
REGRESSOR_REFERENCE = dict(maxIter=2000, stepSize=0.01, maxDepth=6, subsamplingRate=0.8,
                           featureSubsetStrategy="sqrt", minInstancesPerNode=4, seed=42)
CLASSIFIER_LIGHT = dict(maxIter=30, stepSize=0.1, maxDepth=4, subsamplingRate=0.8,
                        featureSubsetStrategy="sqrt", seed=42)
REGRESSOR_LIGHT = dict(maxIter=60, stepSize=0.05, maxDepth=4, subsamplingRate=0.8,
                       featureSubsetStrategy="all", minInstancesPerNode=4, seed=42)

CLASSIFIER_NUMERIC = ["avg_rating", "year", "runtime", "cast_size"]
REGRESSOR_NUMERIC = ["year", "runtime", "cast_size"]


def movie_inputs(movies: DataFrame, enriched: DataFrame) -> DataFrame:
    """Enriched movies in request form: year (catalog median if unknown), runtime, genres, cast.

    Runtime stays NULL when not numeric, and the encoder's default of 95
    fills it, exactly as for a request without a runtime.
    """
    years = movies.select(title_year("title").alias("y"))
    median_year = years.agg(F.median("y").cast("double").alias("_my"))
    one = enriched_latest(enriched)
    return (one.crossJoin(F.broadcast(median_year)).select(
        "movie_id",
        F.coalesce(title_year("title").cast("double"), F.col("_my")).alias("year"),
        runtime_number("runtime").alias("runtime"),
        pipe_list("genres").alias("genres"),
        cast_list("cast").alias("cast")))


@dataclass
class Vocabulary:
    """Ordered flag tokens of the encoder (genres by name, then stars by rank)."""

    tokens: list[str]

    @classmethod
    def from_tables(cls, genre_vocab: DataFrame, star_vocab: DataFrame) -> "Vocabulary":
        rows = (fe.token_vocabulary(genre_vocab, star_vocab)
                .orderBy("_part", "_o2", "_o1").select("token").collect())
        return cls([r["token"] for r in rows])

    def save(self, spark: SparkSession, path: str) -> None:
        df = spark.createDataFrame([(i, t) for i, t in enumerate(self.tokens)], "position int, token string")
        write_table(df.coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls([r["token"] for r in spark.read.parquet(path).orderBy("position").collect()])


def encoder_stages(vocab: Vocabulary, numeric: list[str]) -> list:
    """Vectorizer and assembler: sparse flags of known tokens, then the numbers in front."""
    flags = CountVectorizerModel.from_vocabulary(vocab.tokens, inputCol="tokens", outputCol="flags", binary=True)
    assembler = VectorAssembler(inputCols=numeric + ["flags"], outputCol="features", handleInvalid="keep")
    return [flags, assembler]


def feature_names(vocab: Vocabulary, numeric: list[str]) -> list[str]:
    """Name of every position of the assembled vector."""
    return list(numeric) + list(vocab.tokens)


def fit(frame: DataFrame, vocab: Vocabulary, numeric: list[str], estimator) -> PipelineModel:
    """Fit encoder plus estimator on an encoded-input frame (cached while boosting)."""
    cached = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=encoder_stages(vocab, numeric) + [estimator]).fit(cached)
    finally:
        cached.unpersist()
    return model


def classifier(params: dict | None = None) -> GBTClassifier:
    return GBTClassifier(labelCol="label", featuresCol="features", **(params or CLASSIFIER_LIGHT))


def regressor(params: dict | None = None) -> GBTRegressor:
    return GBTRegressor(labelCol="label", featuresCol="features", **(params or REGRESSOR_LIGHT))


def hit_probability(model: PipelineModel, encoded: DataFrame) -> DataFrame:
    """Encoded rows with ``probability`` = the classifier's probability of a hit."""
    out = model.transform(encoded)
    return out.withColumn("probability", vector_to_array("probability")[1])


def rating_prediction(model: PipelineModel, encoded: DataFrame) -> DataFrame:
    """Encoded rows with the regressor's raw ``prediction``."""
    return model.transform(encoded)


def clip_rating(x):
    """Clip a real rating to [0, 5]; NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(0.0)), F.lit(5.0)))


@dataclass
class Bundle:
    """A trained pipeline with its vocabulary, numeric layout and thresholds."""

    model: PipelineModel
    vocab: Vocabulary
    numeric: list[str]
    thresholds: DataFrame | None = None

    def save(self, path: str) -> str:
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/model")
        self.vocab.save(spark, f"{path}/vocabulary")
        spark.createDataFrame([(i, c) for i, c in enumerate(self.numeric)], "position int, name string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/numeric")
        if self.thresholds is not None:
            write_table(self.thresholds.coalesce(1), f"{path}/thresholds")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str, with_thresholds: bool = False) -> "Bundle":
        model = PipelineModel.load(f"{path}/model")
        vocab = Vocabulary.load(spark, f"{path}/vocabulary")
        numeric = [r["name"] for r in spark.read.parquet(f"{path}/numeric").orderBy("position").collect()]
        thresholds = spark.read.parquet(f"{path}/thresholds") if with_thresholds else None
        return cls(model, vocab, numeric, thresholds)


def grouped_importances(names: list[str], importances: list[float]) -> list[tuple[str, float]]:
    """Importances summed into Stars, Genre and the numeric inputs."""
    groups: dict[str, float] = {}
    for name, value in zip(names, importances):
        if name.startswith("star:"):
            key = "Stars"
        elif name.startswith("genre:"):
            key = "Genre"
        else:
            key = name
        groups[key] = groups.get(key, 0.0) + float(value)
    return sorted(groups.items(), key=lambda kv: (-kv[1], kv[0]))
