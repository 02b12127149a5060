"""Link tracking over a stream of article changes that may be late, duplicated or out of order.

Each job persists the state it needs to resume in its ``store`` directory. See `run_streams` for
the trigger interval ``every``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.titles import page_key
from tallyrank.operators.articles.changes import (
    latest_versions,
    get_base_articles,
    get_rejected_changes,
    get_valid_changes,
)
from tallyrank.operators.articles.links import explode_links, to_outlines
from tallyrank.operators.skew import get_shuffle_partitions
from tallyrank.sources.scratch import temporary_table
from tallyrank.sources.stored_table import StoredTable
from tallyrank.streaming.runner import (
    append_batch_idempotently,
    deduplicate_stream,
    build_log_sink,
    run_streams,
)

# Number of article_id hash buckets used to cluster the stored versions.
_N_BUCKETS = 65_536


def stream_link_log(
    changes: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Log each upsert's links exactly once as ``(change_id, link_no, article_id, src, dst)``.

    The log is the Parquet directory ``store/links``. Rejected changes go to ``store/quarantine``.
    """
    spark = changes.sparkSession
    upserts = to_outlines(get_valid_changes(changes).where("NOT deleted"))
    unique_upserts = deduplicate_stream(
        upserts.drop("changed_at", "deleted"), ["change_id"]
    )
    links = explode_links(unique_upserts).select(
        "change_id", "link_no", "article_id", "src", "dst"
    )
    rejected_changes = deduplicate_stream(get_rejected_changes(changes), ["change_id"])
    writers = {
        "links": build_log_sink(links, f"{store}/links"),
        "quarantine": build_log_sink(rejected_changes, f"{store}/quarantine"),
    }
    run_streams(spark, store, writers, every)
    return spark.read.schema(links.schema).parquet(f"{store}/links")


def read_stored_inlink_counts(spark: SparkSession, store: str) -> DataFrame:
    """Read the current counts of `stream_inlink_counts`. Safe to call while the job runs."""
    return _open_count_table(spark, store).read()


def stream_inlink_counts(
    articles: DataFrame, changes: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Maintain ``(page_key, n_links, n_articles)`` for every link target of the current articles.

    ``articles`` is the snapshot before the first change and is read on the first run only. Each
    micro-batch then retracts the links of superseded versions and adds those of the new versions.
    """
    spark = changes.sparkSession
    versions = StoredTable(spark, f"{store}/versions", merge=_cluster_latest_versions)
    counts = _open_count_table(spark, store)
    if not versions.exists:
        versions.replace(
            _cluster_by_bucket(get_base_articles(to_outlines(articles))).selectExpr(
                "article_id",
                "CAST(NULL AS timestamp_ntz) AS changed_at",
                "CAST(NULL AS bigint) AS change_id",
                "targets",
                "bucket",
            )
        )
    if not counts.exists:
        counts.replace(_sum_signed_counts(versions.read().withColumn("sign", F.lit(1))))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(_with_bucket(latest_versions(batch))) as incoming:
            # Write counts first, so a retry after a crash still sees the versions behind the deltas.
            with temporary_table(lookup_stored_versions(versions, incoming)) as stored:
                append_batch_idempotently(
                    counts, _compute_count_deltas(stored, incoming), batch_id
                )
            append_batch_idempotently(versions, _cluster_by_bucket(incoming), batch_id)

    edits = to_outlines(get_valid_changes(changes)).selectExpr(
        "article_id",
        "changed_at",
        "change_id",
        "if(deleted, array(), targets) AS targets",
    )
    run_streams(
        spark, store, {"inlinks": edits.writeStream.foreachBatch(process_batch)}, every
    )
    return read_stored_inlink_counts(spark, store)


def lookup_stored_versions(versions: StoredTable, incoming: DataFrame) -> DataFrame:
    """Return each incoming article's latest stored version, pruning row groups by bucket."""
    buckets = _with_bucket(incoming).agg(F.collect_set("bucket")).first()[0]
    candidates = versions.read_unmerged().where(
        f"bucket IN ({', '.join(map(str, buckets or [-1]))})"
    )
    return latest_versions(candidates.join(incoming, "article_id", "left_semi"))


def _with_bucket(versions: DataFrame) -> DataFrame:
    return versions.withColumn(
        "bucket", F.pmod(F.xxhash64("article_id"), _N_BUCKETS).cast("int")
    )


def _cluster_by_bucket(versions: DataFrame) -> DataFrame:
    """Repartition versions by bucket range and sort each partition by bucket."""
    n_ranges = get_shuffle_partitions(versions.sparkSession)
    range_id = F.expr(f"bigint(bucket) * {n_ranges} DIV {_N_BUCKETS}")
    return _with_bucket(versions).repartition(range_id).sortWithinPartitions("bucket")


def _cluster_latest_versions(versions: DataFrame) -> DataFrame:
    return _cluster_by_bucket(latest_versions(versions))


def _compute_count_deltas(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute count deltas for incoming versions, ignoring any older than the stored version."""
    current = latest_versions(stored.unionByName(incoming))
    added = current.withColumn("sign", F.lit(1))
    removed = stored.withColumn("sign", F.lit(-1))
    return _sum_signed_counts(added.unionByName(removed))


def _sum_signed_counts(versions: DataFrame) -> DataFrame:
    """Compute net counts per page, adding versions with ``sign`` 1 and subtracting the rest."""
    per_article = (
        versions.select("article_id", "sign", F.explode("targets").alias("target"))
        .groupBy(page_key("target").alias("page_key"), "article_id", "sign")
        .agg(F.sum("sign").alias("n_links"))
        .where("page_key != ''")
    )
    return _add_up(per_article.withColumnRenamed("sign", "n_articles"))


def _open_count_table(spark: SparkSession, store: str) -> StoredTable:
    return StoredTable(spark, f"{store}/counts", merge=_add_up)


def _add_up(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("page_key").agg(
        F.sum("n_links").alias("n_links"), F.sum("n_articles").alias("n_articles")
    )
    return totals.where("n_links != 0 OR n_articles != 0")
