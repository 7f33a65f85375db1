"""Model jobs with Spark ML: category from text, and next-day view forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.operators.landing import LANDING_COLUMNS, current_landing
from trendlake.plans import inputs
from trendlake.schemas import SNAPSHOT
from trendlake.session import checkpointed

HELD_OUT_PREFIXES = ["A", "B", "C", "D"]


WORD_SPLIT = r"[^\p{L}\p{N}]+"
# Weight of each text field in the classifier's features: titles carry the
# category, tags and long descriptions mostly add noise.
FIELD_WEIGHTS = {"title_words": 1.0, "tag_words": 0.1, "description_words": 0.02}
HASHED_FEATURES = 1 << 14


def _words(c) -> F.Column:
    return F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), WORD_SPLIT), lambda w: w != "")


def category_examples(entries: DataFrame, lists: DataFrame) -> DataFrame:
    """One example per video id: words of its first clean row and its known category label.

    The first row is the least (region, year, month, day, position); the label is
    the row's category id when some category list has an item with that id.
    """
    # Copies of a row don't change a minimum, so they need no removal.
    rows = current_landing(entries.select(
        *LANDING_COLUMNS, "id", F.col("snippet.categoryId").alias("label"), F.col("snippet.title").alias("title"),
        F.col("snippet.tags").alias("tags"), F.col("snippet.description").alias("description")))
    first = rows.groupBy("id").agg(
        F.min(F.struct(*SNAPSHOT, "position", "label", "title", "tags", "description")).alias("_f"))
    known = lists.select(F.explode("items").alias("i")).select(F.col("i.id").alias("label")).distinct()
    # Training reads the examples several times; their texts are gathered once.
    examples = checkpointed(first.select("id", "_f.label", "_f.title", "_f.tags", "_f.description")
                            .join(F.broadcast(known), "label", "left_semi"))
    return examples.select(
        "label", "id",
        _words(F.col("title")).alias("title_words"),
        F.transform(F.coalesce(F.col("tags"), F.array()), lambda t: F.lower(F.trim(t))).alias("tag_words"),
        _words(F.col("description")).alias("description_words"))


def category_from_text_model(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes over hashed title, tag and description words; scores held-out ids.

    Each field is hashed into its own feature block and weighted by
    :data:`FIELD_WEIGHTS`.  Ids starting with A, B, C or D are held out; the model
    trains on the rest and predicts one of the training labels for each of them.
    """
    examples = category_examples(inputs.chart_entries(spark, root), inputs.category_lists(spark, root))
    held = F.substring("id", 1, 1).isin(HELD_OUT_PREFIXES)
    train, test = examples.where(~held), examples.where(held)
    # Only training needs label numbers, so ids whose label no training example has are scored too.
    indexer = StringIndexer(inputCol="label", outputCol="y").fit(train)
    stages, blocks = [], []
    for field, weight in FIELD_WEIGHTS.items():
        stages.append(HashingTF(inputCol=field, outputCol=f"{field}_tf", numFeatures=HASHED_FEATURES))
        stages.append(ElementwiseProduct(scalingVec=Vectors.dense([weight] * HASHED_FEATURES),
                                         inputCol=f"{field}_tf", outputCol=f"{field}_w"))
        blocks.append(f"{field}_w")
    stages.append(VectorAssembler(inputCols=blocks, outputCol="features"))
    stages.append(NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial"))
    model = Pipeline(stages=stages).fit(indexer.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return back.transform(model.transform(test)).select("id", "label", "predicted")


FORECAST_START = "2024-10-25"
FORECAST_END = "2024-10-31"


def view_history_features(items: DataFrame) -> DataFrame:
    """Items with views and features from earlier days of the same id in the same region."""
    w = Window.partitionBy("region", "id").orderBy("date")
    x = items.where(F.col("views").isNotNull()).select("region", "id", "date", "views", "position")
    for k in (1, 2, 3):
        x = (x.withColumn(f"d{k}", F.lag("date", k).over(w))
              .withColumn(f"v{k}", F.lag("views", k).over(w))
              .withColumn(f"p{k}", F.lag("position", k).over(w)))
    log = lambda c: F.log1p(F.col(c).cast("double"))
    return x.select(
        "region", "id", "date", "views",
        (F.col("d1") == F.date_sub("date", 1)).alias("on_prev_day"),
        log("v1").alias("lv1"),
        F.coalesce(log("v1") - log("v2"), F.lit(0.0)).alias("g1"),
        F.coalesce(log("v2") - log("v3"), F.lit(0.0)).alias("g2"),
        F.coalesce(F.datediff("d1", "d2"), F.lit(0)).cast("double").alias("gap1"),
        F.coalesce(F.col("p1"), F.lit(0)).cast("double").alias("pos1"),
        F.coalesce(F.col("p1") - F.col("p2"), F.lit(0)).cast("double").alias("dpos"),
        F.col("v2").isNotNull().cast("double").alias("has2"),
        (log("views") - log("v1")).alias("target"))


def next_day_views_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast views on the next day an id stays on a region's chart, from its history so far.

    A gradient-boosted regression learns the log growth from the previous day's
    views, recent growth and position; it trains on items dated up to the day
    before the forecast window and scores the window's items.
    """
    feats = view_history_features(inputs.items(spark, root, "views")).where("on_prev_day")
    start, end = F.lit(FORECAST_START).cast("date"), F.lit(FORECAST_END).cast("date")
    train = feats.where(F.col("date") < start)
    targets = feats.where((F.col("date") >= start) & (F.col("date") <= end))
    assemble = VectorAssembler(inputCols=["lv1", "g1", "g2", "gap1", "pos1", "dpos", "has2"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="target", maxIter=40, maxDepth=4, seed=7)
    model = Pipeline(stages=[assemble, gbt]).fit(train)
    scored = model.transform(targets)
    predicted = F.expm1(F.col("lv1") + F.col("prediction"))
    return scored.select("region", "id", F.col("date").alias("day"), F.col("views").alias("actual"),
                         predicted.alias("predicted"))
