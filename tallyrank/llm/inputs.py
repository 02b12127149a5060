"""Input table readers and shared configuration for the built-in jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.mixing import Recipe
from tallyrank.sources.tables import table_path, choose_partition_count

# Documents have no domain, so the mix derives it from the source. Unlisted sources map to "web".
DOMAINS = {
    "science": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7", "src8"),
}

RECIPE = Recipe(
    weights={("web",): 5, ("books",): 3, ("science",): 2, ("*", "en"): 3}, max_epochs=2
)


@dataclass(frozen=True)
class LabelConfig:
    """A target column in ``labels``, the fold held out from training, and a score threshold."""

    column: str
    n_folds: int
    held_out_fold: int
    threshold: float

    @property
    def held_out(self) -> Column:
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.n_folds == self.held_out_fold
        )

    @property
    def predicted(self) -> Column:
        return F.col("score") >= self.threshold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_input(spark, data_dir, "labels").where(~self.held_out)
        return labels.select("doc_id", F.col(self.column).alias("label"))


QUALITY = LabelConfig("quality", n_folds=3, held_out_fold=1, threshold=0.5)
TOXICITY = LabelConfig("toxic", n_folds=4, held_out_fold=2, threshold=0.3)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table, repartitioning across cores if the scan cannot be split."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    n_partitions = choose_partition_count(df)
    return df.repartition(n_partitions) if n_partitions else df


def with_domain(documents: DataFrame) -> DataFrame:
    """Set each document's ``domain`` from its source."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return documents.withColumn("domain", domain)
