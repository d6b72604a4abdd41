"""Learned and statistical views of contract records (Spark ML, distributed)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions import (
    as_of_column,
    city_expr,
    end_date_text,
    parse_decimal,
    parsed_metadata,
    price_incl_tax_expr,
    product_type_expr,
    products_expr,
    rate_text,
    raw_product_type_expr,
)
from ledgerline.operators.spelling import spelling_folds


def pricing_features(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records with TTC, tax rate and months from ``as_of`` to the end date."""
    end = F.to_date(end_date_text("MetaData"), "yyyy-MM-dd")
    return records.select(
        "Id_Client",
        "HTT_TVA",
        "source_file",
        price_incl_tax_expr().alias("TTC"),
        parse_decimal(rate_text("HTT_TVA")).alias("tva"),
        F.months_between(end, as_of_column(as_of)).alias("months_to_expiry"),
    )


def kmeans_price_segments(records: DataFrame, k: int = 6, seed: int = 7, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cluster priced contracts with an end date by (TTC, tax rate, months to expiry).

    Features are standardised, so no single unit dominates the distance.
    Returns each usable contract with its ``segment`` and the distance to
    its segment centre (in standardised units).
    """
    base = pricing_features(records, as_of).where(
        F.col("TTC").isNotNull() & F.col("tva").isNotNull() & F.col("months_to_expiry").isNotNull()
    )
    assembler = VectorAssembler(inputCols=["TTC", "tva", "months_to_expiry"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment")
    # The fit makes one pass per iteration; the parsed features are kept for
    # those passes (memory, then disk) and released before the lazy scoring.
    base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[assembler, scaler, kmeans]).fit(base)
    finally:
        base.unpersist()
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(base)
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    features = vector_to_array("_features")
    centre = F.get(centre_arr, F.col("segment"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(features, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return scored.select(
        "Id_Client",
        "HTT_TVA",
        "TTC",
        "tva",
        "months_to_expiry",
        F.col("segment").cast("int").alias("segment"),
        dist.alias("distance"),
    )


def type_training_rows(records: DataFrame) -> DataFrame:
    """Rows usable to learn the product type: products, city, folded label, arrival time."""
    # The entries are a column of their own, so that each text is parsed once.
    base = records.select("received_at", parsed_metadata("MetaData").alias("entries")).select(
        "received_at",
        products_expr().alias("products"),
        F.coalesce(city_expr(), F.lit("")).alias("city"),
        raw_product_type_expr().alias("raw_type"),
    ).where(F.col("raw_type").isNotNull() & (F.size("products") > 0))
    folds = spelling_folds(records).select(F.col("raw").alias("raw_type"), F.col("folded").alias("label_text"))
    return base.join(folds, "raw_type")


def product_type_classifier(records: DataFrame, split_at: str = "2024-11-01") -> DataFrame:
    """Train on rows received before ``split_at``, test on the rest; report accuracy.

    Features: hashed bag of listed products plus the one-hot city. Model:
    multinomial naive Bayes (one pass over the data to count, then a
    broadcast model), trained and scored on the executors.
    """
    spark = records.sparkSession
    # Each pipeline stage fits in its own pass; the parsed rows are kept
    # (memory, then disk) for those passes instead of re-parsing the JSON
    # every time. A lost executor's share is recomputed from the lineage.
    rows = type_training_rows(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cut = F.col("received_at") < F.lit(split_at).cast("timestamp_ntz")
        train, test = rows.where(cut), rows.where(~cut)
        pipeline = Pipeline(
            stages=[
                StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
                HashingTF(inputCol="products", outputCol="_products", numFeatures=1 << 18),
                StringIndexer(inputCol="city", outputCol="_city_ix", handleInvalid="keep"),
                OneHotEncoder(inputCols=["_city_ix"], outputCols=["_city"], handleInvalid="keep"),
                VectorAssembler(inputCols=["_products", "_city"], outputCol="_features"),
                NaiveBayes(featuresCol="_features", labelCol="label", modelType="multinomial", smoothing=1.0),
            ]
        )
        model = pipeline.fit(train)
        evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
        accuracy = float(evaluator.evaluate(model.transform(test)))
        counts = rows.agg(
            F.count(F.when(cut, 1)).alias("train_rows"), F.count(F.when(~cut, 1)).alias("test_rows")
        ).first()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(counts.train_rows, counts.test_rows, accuracy)], "train_rows bigint, test_rows bigint, accuracy double"
    )


def ttc_anomaly_scores(
    records: DataFrame, threshold: float = 3.5, accuracy: int = 10000, least_spread: float = 0.01
) -> DataFrame:
    """Robust z-score of each contract's TTC within its (product type, city, tax rate) group.

    score = |TTC - median| / (IQR / 1.349), where the interquartile range
    divided by 1.349 estimates the standard deviation of normal data but
    ignores outliers. The median and quartiles come from one bounded-memory
    quantile sketch per group (``percentile_approx``), built map-side, so a
    huge group never has to fit in one task and the records are read twice
    (statistics, then scores) rather than once per statistic. The
    estimated deviation is at least ``least_spread`` of the median, and at
    least one cent, so a price that departs from a group with one common price
    still gets a score. Rows without TTC score NULL. ``is_anomaly`` flags
    score > ``threshold``.
    """
    # The entries are a column of their own, so that each text is parsed once.
    base = records.select("Id_Client", "HTT_TVA", "source_file", parsed_metadata("MetaData").alias("entries")).select(
        "Id_Client",
        "HTT_TVA",
        "source_file",
        price_incl_tax_expr().alias("TTC"),
        product_type_expr().alias("product_type"),
        city_expr().alias("city"),
        parse_decimal(rate_text("HTT_TVA")).alias("tva"),
    )
    keys = ["product_type", "city", "tva"]
    stats = (
        base.groupBy(*keys)
        .agg(
            F.percentile_approx("TTC", [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.count("TTC").alias("group_rows"),
        )
        .select(
            *keys,
            F.get("_q", 1).alias("median_ttc"),
            (F.get("_q", 2) - F.get("_q", 0)).alias("iqr_ttc"),
            "group_rows",
        )
    )
    cond = [base[k].eqNullSafe(stats[k]) for k in keys]
    joined = base.join(stats, cond, "left").select(base["*"], "median_ttc", "iqr_ttc", "group_rows")
    dev = F.abs(F.col("TTC") - F.col("median_ttc"))
    spread = F.greatest(F.col("iqr_ttc") / 1.349, F.abs("median_ttc") * least_spread, F.lit(0.01))
    return joined.withColumn("score", dev / spread).withColumn(
        "is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False))
    )
