"""Learned models on top of the screening features (Spark ML, trained and applied distributed).

* a fraud score for large posted transfers, learned from settled dispute outcomes;
* behaviour clusters of accounts from their risk indicators and activity.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import ScreenParams
from txsentry.functions.columns import is_posted, ts_lit
from txsentry.operators.reports import risk_indicators
from txsentry.plans.analytics import transfer_labels
from txsentry.operators.rules import transfer_set
from txsentry.operators.temporal import sum_before
from txsentry.plans.batch import flagged_large_transfers
from txsentry.sources.tables import Tables

# Features of the fraud score: how much the receiver passes on right after (mules move
# money within minutes), and whether the sender itself just received money or logged in.
TRANSFER_FEATURES = ["log_onward_10m", "log_onward_1d", "pass_through", "post_login"]

# Windows after a transfer in which the receiver's own outgoing transfers are counted.
ONWARD_WINDOWS_S = {"10m": 600, "1d": 86400}


def onward_transfers(transfers: DataFrame, large: DataFrame, windows: dict[str, int] = ONWARD_WINDOWS_S) -> DataFrame:
    """Per large transfer: how many transfers (any size or status) its receiver sent in
    ``[t, t + w]`` for each window ``w``, as differences of exact prefix counts per
    (account, day); a mule passes money on within minutes."""
    out = transfer_set(transfers, None, posted=False).select(
        F.col("sender_account_id").alias("account_id"), "t", F.lit(1).cast("decimal(15,2)").alias("amount"))
    result = large.select("id")
    for name, w in windows.items():
        probes = large.select(F.struct(F.col("id"), F.lit(0).alias("side")).alias("probe_id"),
                              F.col("receiver_account_id").alias("account_id"), "t").unionByName(
            large.select(F.struct(F.col("id"), F.lit(1).alias("side")).alias("probe_id"),
                         F.col("receiver_account_id").alias("account_id"),
                         (F.col("t") + F.expr(f"INTERVAL {w + 1} SECONDS")).alias("t")))
        signed = F.when(F.col("probe_id.side") == 1, F.col("total")).otherwise(-F.col("total"))
        counts = sum_before(out, probes, "account_id").groupBy(F.col("probe_id.id").alias("id")).agg(
            F.sum(signed).cast("double").alias(f"onward_{name}_count"))
        result = result.join(counts, "id", "left")
    return result


def transfer_features(tables: Tables) -> DataFrame:
    """Per large posted transfer with a time (all history): the model's features.

    They use only logins and transfers, including what happened after the transfer.
    """
    large = flagged_large_transfers(tables)
    onward = onward_transfers(tables.transfers, large)

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("double")

    def log_count(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))

    return large.join(onward, "id", "left").select(
        "id", "t",
        log_count("onward_10m_count").alias("log_onward_10m"),
        log_count("onward_1d_count").alias("log_onward_1d"),
        flag(F.col("last_pass_through_t").isNotNull()).alias("pass_through"),
        flag(F.col("last_post_login_t").isNotNull()).alias("post_login"),
    )


def fraud_score_model(tables: Tables, disputes: DataFrame, as_of: datetime, model_path: str) -> tuple[DataFrame, float]:
    """Train on labelled transfers with even ids, evaluate ROC AUC on odd ids, save the model
    and score every large posted transfer of the year before ``as_of``.

    Returns ``(scores, held_out_auc)``; scores are ``transaction_id, score`` in [0, 1].
    """
    feats = transfer_features(tables).checkpoint()
    labels = transfer_labels(disputes).select(F.col("transaction_id").alias("id"), F.col("label").cast("double"))
    labelled = feats.join(labels, "id")
    train = labelled.where(F.col("id") % 2 == 0)
    test = labelled.where(F.col("id") % 2 == 1)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=TRANSFER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.3, maxIter=100),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    year = feats.where((F.col("t") >= ts_lit(as_of - timedelta(days=365))) & (F.col("t") < ts_lit(as_of)))
    scored = PipelineModel.load(model_path).transform(year).select(
        F.col("id").alias("transaction_id"), vector_to_array("probability")[1].alias("score"))
    return scored, auc


CLUSTER_FEATURES = ["metric_a", "metric_b", "log_inflow", "log_sent", "log_received", "log_sent_amount",
                    "log_logins", "log_counterparties", "business"]


def account_features(tables: Tables, p: ScreenParams) -> DataFrame:
    """Per account: risk indicators of the period and its activity volumes."""
    period = p.period
    ind = risk_indicators(tables, period, p)
    posted = tables.transfers.where(is_posted("status")).select("id", "sender_account_id", "receiver_account_id",
                                                                 "amount").distinct()
    sent = posted.groupBy(F.col("sender_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("n_sent"), F.sum("amount").alias("sent_amount"),
        F.count_distinct("receiver_account_id").alias("n_receivers"))
    received = posted.groupBy(F.col("receiver_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("n_received"))
    logins = tables.logins.select("id", "account_id").distinct().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_logins"))
    acc = tables.accounts.select(F.col("id").alias("account_id"),
                                 (F.lower(F.trim("account_type")) == "business").alias("_b"))
    df = ind.join(sent, "account_id", "left").join(received, "account_id", "left") \
        .join(logins, "account_id", "left").join(acc, "account_id", "left")

    def lg(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return df.select(
        "account_id",
        F.col("metric_a").cast("double").alias("metric_a"), F.col("metric_b").cast("double").alias("metric_b"),
        lg("metric_c").alias("log_inflow"), lg("n_sent").alias("log_sent"), lg("n_received").alias("log_received"),
        lg("sent_amount").alias("log_sent_amount"), lg("n_logins").alias("log_logins"),
        lg("n_receivers").alias("log_counterparties"),
        F.coalesce(F.col("_b"), F.lit(False)).cast("double").alias("business"),
    )


def account_risk_clusters(tables: Tables, p: ScreenParams, k: int = 6, seed: int = 5) -> DataFrame:
    """K-means behaviour groups of accounts over standardised indicators and activity."""
    feats = account_features(tables, p).checkpoint()  # the scaler, the clustering and the result all read them
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("account_id", F.col("cluster").cast("int").alias("cluster"),
                                         *CLUSTER_FEATURES)
