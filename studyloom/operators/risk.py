"""Academic-risk model: hold-out split, training statistics, forest, metrics, scoring.

The whole model -- median fill and standardising of numeric features, mode
fill and one-hot encoding of categorical ones, the assembler and the random
forest -- is one MLlib ``PipelineModel``. Fill values and scales enter it as
literals of a ``SQLTransformer`` statement, so a saved and reloaded model
scores exactly as the one that was trained.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import bound
from .features import CATEGORICAL_FEATURES
from ..sources.storage import work_dir
from .ordering import keyed_running_totals, running_totals

LABEL = "at_risk"
# What each task may hold of node statistics while the forest is trained.
SPLIT_MEMORY_MB = 256
# A forest keeps a few numbers for each row and tree while it grows. Above this many
# pairs of them it is grown in parts of PART_TREES trees, one after the other.
ROW_TREES, PART_TREES = 16_000_000, 40


# ---------------------------------------------------------------------------
# Hold-out split

def group_split(frame: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Train or test per enrolment; every enrolment of a student on one side.

    The side is a seeded hash of ``id_student`` (the first 32 bits of the md5
    of ``"<seed>:<id_student>"``, in 10,000 buckets), so it depends on nothing
    but the student and the seed -- not on partitioning or on other rows --
    and any engine with md5 can reproduce it.
    """
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("id_student").cast("string")))
    bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(10_000))
    return frame.withColumn(
        "split", F.when(bucket < int(round(test_share * 10_000)), F.lit("test"))
        .otherwise(F.lit("train")))


# ---------------------------------------------------------------------------
# Training statistics

def exact_medians(train: DataFrame, features: list[str]) -> dict[str, float | None]:
    """The median of each feature's non-null values; no task holds all values of a feature.

    Values are counted per feature, the counts are summed up in order of value,
    and the one or two middle ranks are picked.
    """
    value = lambda c: F.col(c).cast("double")
    pairs = train.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), value(c).alias("x")) for i, c in enumerate(features)]))
        .alias("p")).select("p.*").where("x is not null")
    counts = pairs.groupBy("i", "x").agg(F.count(F.lit(1)).alias("n"))
    ranked = keyed_running_totals(counts, ["i"], [F.col("x")], ["n"])
    totals = ranked.groupBy("i").agg(F.sum("n").alias("total"))
    holds = lambda rank: (rank <= F.col("cum_n")) & (rank > F.col("cum_n") - F.col("n"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = (ranked.join(F.broadcast(totals), "i").where(holds(low) | holds(high))
              .groupBy("i").agg(((F.min("x") + F.max("x")) / 2).alias("median")).collect())
    found = {r["i"]: r["median"] for r in middle}
    return {c: found.get(i) for i, c in enumerate(features)}


def numeric_statistics(train: DataFrame, features: list[str], exact: bool = True,
                       accuracy: int = 10_000) -> DataFrame:
    """Per feature: median of non-null values, then mean and population
    deviation after filling nulls with it (scale 1 when the deviation is 0)."""
    if exact:
        found = exact_medians(train, features)
    else:
        row = train.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy)
                          for c in features]).first()
        found = dict(zip(features, row))
    medians = {f"m{i}": found[c] for i, c in enumerate(features)}
    filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians[f"m{i}"]))
                            .alias(f"f{i}") for i, c in enumerate(features)])
    moments = filled.agg(*[F.avg(f"f{i}").alias(f"a{i}") for i in range(len(features))],
                         *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(len(features))]
                         ).first()
    rows = []
    for i, c in enumerate(features):
        sd = moments[f"s{i}"]
        rows.append((c, medians[f"m{i}"], moments[f"a{i}"],
                     1.0 if sd is None or sd == 0 else float(sd)))
    return train.sparkSession.createDataFrame(
        rows, "feature string, median double, mean double, scale double")


def categorical_statistics(train: DataFrame, features: list[str]) -> DataFrame:
    """Per (feature, value): rows after filling nulls with the mode; ``is_mode`` marks it.

    The mode is the most frequent non-null value, ties to the smallest in
    binary order. Counts come from one aggregation over the stacked columns.
    """
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in features)
    long = train.selectExpr(f"stack({len(features)}, {stack}) AS (feature, value)")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    modes = (counts.where(F.col("value").isNotNull()).groupBy("feature")
             .agg(F.min_by("value", F.struct(-F.col("rows"), F.col("value"))).alias("mode")))
    nulls = counts.where(F.col("value").isNull()).select("feature", F.col("rows").alias("_nulls"))
    j = counts.where(F.col("value").isNotNull()).join(modes, "feature").join(nulls, "feature", "left")
    is_mode = F.col("value") == F.col("mode")
    out = j.select("feature", "value",
                   (F.col("rows") + F.when(is_mode, F.coalesce("_nulls", F.lit(0))).otherwise(0))
                   .cast("long").alias("rows"),
                   is_mode.alias("is_mode"))
    # One row per category: a small table, gathered once so the model build
    # and the bundle reuse it without recomputing the counts.
    return train.sparkSession.createDataFrame(out.collect(), out.schema)


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def preparation_statement(numeric: list[tuple[str, float, float, float]],
                          modes: dict[str, str]) -> str:
    """SQL that fills and standardises numeric features and fills categorical ones."""
    parts = ["*"]
    for name, median, mean, scale in numeric:
        med = _sql_literal(median if median is not None else 0.0)
        parts.append(f"(coalesce(CAST(`{name}` AS DOUBLE), {med}) - {_sql_literal(mean or 0.0)})"
                     f" / {_sql_literal(scale)} AS `_num_{name}`")
    for name, mode in modes.items():
        parts.append(f"coalesce(CAST(`{name}` AS STRING), {_sql_literal(mode)}) AS `_cat_{name}`")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def class_weights(train: DataFrame) -> tuple[float, float]:
    """Balanced weights ``n / (2 * n_class)`` for classes 0 and 1."""
    r = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("p")).first()
    n, p = r["n"], r["p"]
    neg = n - p
    return (n / (2.0 * neg) if neg else 1.0, n / (2.0 * p) if p else 1.0)


def risk_pipeline(numeric_stats: DataFrame, cat_stats: DataFrame, numeric: list[str],
                  categorical: list[str], trees: int = 320, depth: int = 14,
                  min_leaf: int = 8, seed: int = 42) -> Pipeline:
    """The stages from the feature table to the forest, which is the last one."""
    stats = {r["feature"]: r for r in numeric_stats.collect()}
    modes = {r["feature"]: r["value"] for r in cat_stats.where("is_mode").collect()}
    prep = SQLTransformer(statement=preparation_statement(
        [(c, stats[c]["median"], stats[c]["mean"], stats[c]["scale"]) for c in numeric],
        {c: modes.get(c) for c in categorical}))
    indexer = StringIndexer(inputCols=[f"_cat_{c}" for c in categorical],
                            outputCols=[f"_idx_{c}" for c in categorical],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"_idx_{c}" for c in categorical],
                            outputCols=[f"_vec_{c}" for c in categorical], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"_num_{c}" for c in numeric]
                                + [f"_vec_{c}" for c in categorical], outputCol="features")
    # Node ids are cached (and checkpointed every 10 rounds) so deep trees do not
    # re-walk every row from the root each round. Every running task holds the
    # statistics of all nodes that a pass splits, so their size is kept small; a
    # large forest takes more passes instead, each over the trees it splits.
    forest = RandomForestClassifier(labelCol=LABEL, featuresCol="features", weightCol="_weight",
                                    numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf,
                                    featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True,
                                    checkpointInterval=10, maxMemoryInMB=SPLIT_MEMORY_MB)
    return Pipeline(stages=[prep, indexer, encoder, assembler, forest])


def fit_forest(forest: RandomForestClassifier, rows: DataFrame) -> RandomForestClassificationModel:
    """Grow the forest on ``rows``; a large one in parts, whose trees are then put together.

    The trees of a forest are independent of each other, so parts with seeds of
    their own make the same kind of forest, and only one part's working data is held.
    """
    trees = forest.getNumTrees()
    if trees <= PART_TREES or rows.count() * trees <= ROW_TREES:
        return forest.fit(rows)
    parts = [forest.copy({forest.numTrees: min(PART_TREES, trees - first),
                          forest.seed: forest.getSeed() + 1_000_003 * first}).fit(rows)
             for first in range(0, trees, PART_TREES)]
    context = rows.sparkSession.sparkContext
    ml = context._jvm.org.apache.spark.ml.classification
    grown = context._gateway.new_array(ml.DecisionTreeClassificationModel, trees)
    for i, tree in enumerate(tree for part in parts for tree in part.trees):
        grown[i] = tree._java_obj
    whole = ml.RandomForestClassificationModel(forest.uid, grown, parts[0].numFeatures, parts[0].numClasses)
    model = forest._copyValues(RandomForestClassificationModel(whole))
    model._transfer_params_to_java()
    return model


def fit_risk_model(train: DataFrame, numeric: list[str], categorical=CATEGORICAL_FEATURES,
                   trees: int = 320, depth: int = 14, min_leaf: int = 8, seed: int = 42):
    """Fit the model on the training side; returns (model, numeric stats, category stats).

    The training rows are turned into vectors once and kept while the forest,
    which reads them several times before its first split, is trained.
    """
    num_stats = numeric_statistics(train, numeric)
    cat_stats = categorical_statistics(train, list(categorical))
    w0, w1 = class_weights(train)
    # Tree training parallelises over input partitions: spread the rows over
    # the cluster's cores, the same number to each (a small feature table may arrive as one
    # partition, a large one as a few more than there are cores, which would wait for those).
    spark = train.sparkSession
    work_dir(spark)
    cores = spark.sparkContext.defaultParallelism
    parts = cores * max(1, train.rdd.getNumPartitions() // cores)
    *steps, forest = risk_pipeline(num_stats, cat_stats, numeric, list(categorical), trees, depth,
                                   min_leaf, seed).getStages()
    prepared = Pipeline(stages=steps).fit(train)
    weight = F.when(F.col(LABEL) == 1, F.lit(w1)).otherwise(F.lit(w0)).alias("_weight")
    rows = (prepared.transform(train.repartition(parts, "id_student")).select(LABEL, "features", weight)
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        fitted = fit_forest(forest, rows)
    finally:
        rows.unpersist()
    return PipelineModel([*prepared.stages, fitted]), num_stats, cat_stats


def fit_correction(scored: DataFrame, label: str = LABEL, prob: str = "probability"):
    """A rising step from the forest's probability to the share at risk among enrolments like these.

    Probabilities are first counted in steps of a thousandth, so that the fit reads
    a bounded number of rows. It goes behind the forest in a pipeline and adds ``corrected``.
    """
    counts = scored.groupBy(F.round(prob, 3).alias("step")).agg(
        F.avg(F.col(label).cast("double")).alias("share"), F.count("*").cast("double").alias("n"))
    fitted = IsotonicRegression(featuresCol="step", labelCol="share", weightCol="n",
                                predictionCol="corrected").fit(counts)
    return fitted.setFeaturesCol("probability").setFeatureIndex(1)


def risk_band(probability) -> tuple:
    score = bound(probability * 100)
    label = (F.when(score >= 70, F.lit("high")).when(score >= 40, F.lit("medium"))
             .otherwise(F.lit("low")))
    return score, label


# ---------------------------------------------------------------------------
# Metrics

def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_metrics(scored: DataFrame, label: str = LABEL, prob: str = "probability",
                           threshold: float = 0.5) -> DataFrame:
    pred = F.col(prob) >= threshold
    y = F.col(label) == 1
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y).alias("positives"),
        F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"))
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        "rows", "positives", _ratio(F.col("positives"), F.col("rows")).alias("positive_rate"),
        "tn", "fp", "fn", "tp",
        _ratio(tp + tn, F.col("rows")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"))


def ranking_metrics(scored: DataFrame, label: str = LABEL, prob: str = "probability") -> DataFrame:
    """ROC AUC (ties count half) and step-wise average precision.

    Rows are first grouped by distinct score (partial aggregation), then
    running totals from the highest score down are computed with
    ``running_totals``, which never puts all scores in one task.
    """
    grouped = scored.groupBy(F.col(prob).alias("p")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    totals = grouped.agg(F.sum("pos").alias("npos"), F.sum("neg").alias("nneg")).first()
    npos, nneg = int(totals["npos"] or 0), int(totals["nneg"] or 0)
    spark = scored.sparkSession
    if npos == 0 or nneg == 0:
        return spark.createDataFrame([(None, None)], "roc_auc double, average_precision double")
    cum = running_totals(grouped, [F.col("p").desc()], ["pos", "neg"])
    neg_below = F.lit(nneg) - F.col("cum_neg")
    auc_num = F.sum(F.col("pos") * (neg_below + 0.5 * F.col("neg")))
    ap = F.sum(F.col("pos") / F.lit(float(npos))
               * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))))
    return cum.agg((auc_num / F.lit(float(npos) * nneg)).alias("roc_auc"),
                   ap.alias("average_precision"))


def class_report(metrics: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")

    def per_class(name, tp_, fp_, fn_, support):
        p, r = _ratio(tp_, tp_ + fp_), _ratio(tp_, tp_ + fn_)
        return metrics.select(F.lit(name).alias("label"), p.alias("precision"),
                              r.alias("recall"), _ratio(2 * p * r, p + r).alias("f1"),
                              support.cast("long").alias("support"))
    one = per_class("1", tp, fp, fn, tp + fn)
    zero = per_class("0", tn, fn, fp, tn + fp)
    both = zero.unionByName(one)
    n = F.sum("support")
    macro = both.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                     F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                     n.cast("long").alias("support"))
    weighted = both.agg(F.lit("weighted avg").alias("label"),
                        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
                        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
                        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"),
                        n.cast("long").alias("support"))
    return reduce(DataFrame.unionByName, [zero, one, macro, weighted])
