"""Feature-vector operators: per-position statistics, standardisation, classifier
training with validation choice, and evaluation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def position_stats(rows: DataFrame, col: str = "embedding") -> DataFrame:
    """Per position: count of finite values, their mean and population std.

    ``posexplode`` plus a grouped aggregate: partial sums are combined
    map-side, so the work is spread however many rows there are.
    """
    values = (rows.where(F.col(col).isNotNull())
              .select(F.posexplode(col).alias("position", "x"))
              .withColumn("x", F.col("x").cast(DoubleType())))
    ok = finite(F.col("x"))
    return values.groupBy("position").agg(
        F.count(F.when(ok, 1)).alias("n"), F.avg(F.when(ok, F.col("x"))).alias("mean"),
        F.stddev_pop(F.when(ok, F.col("x"))).alias("std")).select(
        F.col("position").cast("int"), "n", "mean", "std")


def standardize(rows: DataFrame, stats: DataFrame, col: str = "embedding",
                out: str = "features") -> DataFrame:
    """(x - mean) / std per position, a zero std taken as 1; NULL stays NULL.

    The statistics (one entry per position) are inlined as a scalar subquery
    result, so every row indexes a literal array instead of joining.
    """
    ordered = F.sort_array(F.collect_list(F.struct("position", "mean", "std")))
    means = stats.select(F.transform(ordered, lambda e: e["mean"])).scalar()
    scales = stats.select(F.transform(ordered, lambda e: F.when(e["std"] == 0, F.lit(1.0))
                                      .otherwise(e["std"]))).scalar()
    staged = rows.withColumn("_means", means).withColumn("_scales", scales)
    centred = F.zip_with(F.col(col).cast(ArrayType(DoubleType())), "_means", lambda x, m: x - m)
    scaled = F.slice(F.zip_with(centred, "_scales", lambda x, d: x / d), 1, F.size(col))
    return (staged.withColumn(out, F.when(F.col(col).isNotNull(), scaled))
            .drop("_means", "_scales"))


def train_classifier(train: DataFrame, validation: DataFrame, features: str, label: str,
                     grid=(0.0, 0.01, 0.1, 1.0, 10.0)):
    """Multinomial logistic regression; the regularisation with the best validation accuracy wins."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    def prep(df):
        filled = F.transform(features, lambda x: F.coalesce(x, F.lit(0.0)))
        return df.withColumn("_v", array_to_vector(filled)).withColumn("_y", F.col(label).cast("double"))

    tr, va = prep(train).cache(), prep(validation).cache()
    best = None
    for reg in grid:
        model = LogisticRegression(featuresCol="_v", labelCol="_y", regParam=reg, maxIter=200,
                                   family="multinomial").fit(tr)
        acc = model.transform(va).select(F.avg((F.col("prediction") == F.col("_y")).cast("double"))).first()[0]
        if best is None or (acc or 0.0) > best[1]:
            best = (model, acc or 0.0, reg)
    tr.unpersist()
    va.unpersist()
    return best


def score(model, rows: DataFrame, features: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector, vector_to_array

    filled = F.transform(features, lambda x: F.coalesce(x, F.lit(0.0)))
    scored = model.transform(rows.withColumn("_v", array_to_vector(filled)))
    return (scored.withColumn("probs", vector_to_array("probability"))
            .withColumn("predicted", F.col("prediction").cast("int"))
            .drop("_v", "rawPrediction", "probability", "prediction"))


def confusion(scored: DataFrame, y: str = "label", yhat: str = "predicted") -> DataFrame:
    counts = scored.groupBy(y, yhat).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("row_share", F.col("count") / F.sum("count").over(Window.partitionBy(y)))


def class_report(scored: DataFrame, y: str = "label", yhat: str = "predicted",
                 probs: str | None = "probs") -> DataFrame:
    """Per class precision, recall, F1, support and error; overall accuracy and cross-entropy."""
    classes = (scored.select(F.col(y).alias("c")).union(scored.select(F.col(yhat).alias("c")))
               .distinct())
    stats = scored.agg(F.avg((F.col(y) == F.col(yhat)).cast("double")).alias("accuracy"),
                       *([F.avg(-F.log(F.greatest(F.get(probs, F.col(y)), F.lit(1e-15))))
                          .alias("cross_entropy")] if probs else []))
    tp = scored.where(F.col(y) == F.col(yhat)).groupBy(F.col(y).alias("c")).agg(F.count(F.lit(1)).alias("tp"))
    sup = scored.groupBy(F.col(y).alias("c")).agg(F.count(F.lit(1)).alias("support"))
    pred = scored.groupBy(F.col(yhat).alias("c")).agg(F.count(F.lit(1)).alias("predicted_n"))
    per = (classes.join(tp, "c", "left").join(sup, "c", "left").join(pred, "c", "left")
           .fillna(0, ["tp", "support", "predicted_n"]))
    precision = F.try_divide(F.col("tp").cast("double"), F.col("predicted_n"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("support"))
    acc = stats.select("accuracy").scalar()
    ce = stats.select("cross_entropy").scalar() if probs else F.lit(None).cast(DoubleType())
    return per.select(F.col("c").alias("label"), precision.alias("precision"), recall.alias("recall"),
                      F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
                      "support", (1 - recall).alias("error"), acc.alias("accuracy"),
                      ce.alias("cross_entropy"))


def top_k_text(scored: DataFrame, probs: str = "probs", k: int = 5) -> DataFrame:
    """The k most likely labels per row with their probability as percentage text."""
    ranked = F.slice(F.sort_array(F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("label"))),
                                  True), 1, k)
    return scored.withColumn("top_labels", F.transform(
        ranked, lambda s: F.concat(s["label"].cast("string"), F.lit(": "),
                                   F.format_number(-s["neg"] * 100, 2), F.lit("%"))))

