"""Streaming Silver jobs: parse partner lines and upsert the latest record for each company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType, StringType

from firmlake.operators.companies import drop_null_keys
from firmlake.schemas import (
    COMPANY_SCHEMA,
    COMPANY_VALUE_COLUMNS,
    LINEAGE_COLUMNS,
    PARTNER_SCHEMA,
    PARTNER_CATEGORY,
    layout,
)
from firmlake.sources.delimited import decode_with_diagnostics, record_lines
from firmlake.sources.tables import IncrementalTable, PartitionedTable
from firmlake.streaming.job import StreamJob, format_micro_batch_id

TYPED_PARTNER_SCHEMA = layout(
    PARTNER_SCHEMA,
    batch_id=StringType(),
    archive_name=StringType(),
    line_no=LongType(),
    is_damaged=BooleanType(),
)
LATEST_COMPANY_SCHEMA = layout(
    COMPANY_SCHEMA, first_batch_id=StringType(), last_batch_id=StringType()
)


class PartnerDecode(StreamJob):
    """Parses Bronze partner lines and appends typed rows with lineage, partitioned by batch.

    Stateless and shuffle-free; Spark's file sink commits each micro-batch exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = PartitionedTable(
            spark, f"{root}/partners", TYPED_PARTNER_SCHEMA, ["batch_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        decoded_df = decode_with_diagnostics(
            record_lines(stream_df, PARTNER_CATEGORY),
            PARTNER_SCHEMA,
            keep=LINEAGE_COLUMNS,
        )
        writer = decoded_df.select(TYPED_PARTNER_SCHEMA.names).writeStream.format(
            "parquet"
        )
        return writer.partitionBy(self._table.partition_by).option(
            "path", self._table.path
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            *LINEAGE_COLUMNS, *PARTNER_SCHEMA.names, "is_damaged"
        )


class CompanyUpsert(StreamJob):
    """Upserts each company's record with the highest ``batch_id``. Loads may arrive out of order.

    The merge uses only min and max, so it is order-independent and idempotent, and the stream
    needs no state besides the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = IncrementalTable(
            spark, f"{root}/companies", LATEST_COMPANY_SCHEMA, _latest_rows
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return drop_null_keys(stream_df).writeStream.foreachBatch(self.apply)

    def apply(self, companies: DataFrame, epoch_id: int) -> None:
        updates_df = companies.selectExpr(
            "*", "batch_id AS first_batch_id", "batch_id AS last_batch_id"
        )
        self._table.apply(_latest_rows(updates_df), format_micro_batch_id(epoch_id))

    def read(self) -> DataFrame:
        return self._table.read()


def _latest_rows(companies: DataFrame) -> DataFrame:
    merged_df = companies.groupBy("cnpj").agg(
        F.max(F.struct("last_batch_id", *COMPANY_VALUE_COLUMNS)).alias("latest"),
        F.min("first_batch_id").alias("first_batch_id"),
    )
    return merged_df.select("cnpj", "latest.*", "first_batch_id")
