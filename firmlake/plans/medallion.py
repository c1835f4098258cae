"""The end-to-end pipeline: ingest new archives into Bronze, build Silver and Gold, and publish."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from firmlake.errors import FirmlakeError, MissingDataError
from firmlake.functions.text import UTF_8
from firmlake.functions.times import month_bounds, utc_month
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule
from firmlake.operators.timeline import collect_periods
from firmlake.plans.bronze import Ingested, ingest
from firmlake.plans.deliveries import read_delivery_lines
from firmlake.plans.gold import build_gold, replace_and_publish, replace_silver
from firmlake.plans.lake import SILVER_NAMES, Lake
from firmlake.plans.silver import require_latest_batches
from firmlake.schemas import RECORD_SCHEMAS, layout
from firmlake.session import run_concurrently
from firmlake.sources.archives import DETECT_ENCODING
from firmlake.sources.delimited import decode, is_record, read_csv, record_lines
from firmlake.sources.landing import list_folder, find_latest_text_file
from firmlake.sources.literals import create_literal_df
from firmlake.sources.register import read_table
from firmlake.sources.scratch import scratch_scope
from firmlake.sources.tables import new_batch_id

RUN_LOG_SCHEMA = layout(
    run_month=StringType(),
    archives_consumed=LongType(),
    archives_failed=LongType(),
    company_rows=LongType(),
    partner_rows=LongType(),
    gold_rows=LongType(),
    target_rows=LongType(),
)
STAGE_LOG_SCHEMA = layout(
    step=IntegerType(),
    stage=StringType(),
    bronze_rows=LongType(),
    **{name: LongType() for name in RUN_LOG_SCHEMA.names[-4:]},
)


@dataclass(frozen=True)
class RunOptions:
    """Read options and the profile rule for a pipeline run.

    ``strict`` rejects a delivery that has a corrupt archive. ``encoding`` is 'UTF-8', 'ISO-8859-1'
    or 'detect'. With ``header``, the first line of every file is dropped regardless of its content.
    """

    strict: bool = False
    encoding: str = UTF_8
    header: bool = True
    rule: ProfileRule = DEFAULT_RULE


DEFAULT_OPTIONS = RunOptions()


def refresh(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    batch_id: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> Ingested:
    """Run the full pipeline on the archives in ``landing_dir``, writing to the lake at ``root``.

    Idempotent: after a failure at any point, retry with the same ``batch_id``. Archives that
    arrived after the batch was closed are reported as pending and deferred to the next run.
    """
    return run(Lake(spark, root), list_folder(spark, landing_dir), batch_id, options)


def run(
    lake: Lake,
    landing_files: DataFrame,
    batch_id: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> Ingested:
    """Ingest the new archives in ``landing_files``, then call :func:`rebuild`.

    Corrupt archives are tolerated unless the run is strict; any other failure raises. Rerunning a
    completed batch after a later one leaves the later tables in place.
    """
    result = ingest(
        lake, landing_files, batch_id, strict=options.strict, encoding=options.encoding
    )
    ingested = result.accepted(lake)
    completed_ids = [version.batch_id for version in lake.gold.history()]
    is_stale_rerun = (
        not ingested.consumed
        and batch_id in completed_ids
        and batch_id < max(completed_ids)
    )
    if not is_stale_rerun:
        rebuild(lake, batch_id, options)
    return ingested


def rebuild(lake: Lake, batch_id: str, options: RunOptions = DEFAULT_OPTIONS) -> None:
    """Rebuild Silver and Gold from Bronze under ``batch_id`` and publish them.

    Each category uses the batch ingested by this run, falling back to its latest delivery. Raises
    before anything is written if a category has neither.
    """
    with scratch_scope(lake.spark):
        records = _read_delivery_records(
            lake, list(lake.silver), batch_id, options.header
        )
        replace_and_publish(lake, *records, batch_id, options.rule)


def load_silver(lake: Lake, category: str, batch_id: str, header: bool = True) -> None:
    """Run only the Silver stage for one category: replace its table from Bronze and publish it."""
    with scratch_scope(lake.spark):
        (records,) = _read_delivery_records(lake, [category], batch_id, header)
        lake.silver[category].replace(records, batch_id)
    lake.publish(SILVER_NAMES[category])


def load_gold(lake: Lake, batch_id: str, rule: ProfileRule = DEFAULT_RULE) -> None:
    """Run only the Gold stage: rebuild Gold from the stored Silver tables and publish it."""
    build_gold(lake, batch_id, rule)
    lake.publish("gold_empresas")


def run_stages(
    lake: Lake, stages: Sequence[tuple[str, Callable[[Lake], object]]]
) -> DataFrame:
    """Run named stages in order, reopening the lake for each; return row counts after each one."""
    stage_log = []
    for step, (name, stage) in enumerate(stages, 1):
        stage(Lake(lake.spark, lake.root, lake.database))
        companies, partners, gold = (
            table.read_or_empty() for table in lake.served.values()
        )
        table_dfs = (
            lake.bronze.read(),
            companies,
            partners,
            gold,
            gold.filter("doc_alvo"),
        )
        stage_log.append(
            (step, name, *run_concurrently(lake.spark, *(df.count for df in table_dfs)))
        )
    return create_literal_df(lake.spark, stage_log, STAGE_LOG_SCHEMA)


def _read_delivery_records(
    lake: Lake, categories: list[str], batch_id: str, header: bool
) -> list[DataFrame]:
    lines = {
        category: read_delivery_lines(lake, category, batch_id)
        for category in categories
    }
    if missing := [category for category in categories if lines[category] is None]:
        raise MissingDataError(f"Bronze has no batch of {' or '.join(missing)}")
    return [
        decode(lines[category].filter(is_record(header)), RECORD_SCHEMAS[category])
        for category in lines
    ]


def load_text_files(
    lake: Lake, folder: str, batch_id: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Replace and publish both Silver tables from extracted ``<category>_*.csv`` files.

    Each category uses its most recently modified file in ``folder``; if it has none, this raises
    before anything is written. Returns the union of both stored tables, with ``category`` and
    ``file_path`` columns.
    """
    file_names, records = _read_latest_text_files(lake, folder, options)
    replace_silver(lake, *records, batch_id)
    lake.publish(*SILVER_NAMES.values())
    companies, partners = (
        table.read().select(
            F.lit(category).alias("category"), F.lit(file_name).alias("file_path"), "*"
        )
        for (category, file_name), table in zip(
            file_names.items(), lake.silver.values()
        )
    )
    return companies.unionByName(partners, allowMissingColumns=True)


def rebuild_from_text(
    lake: Lake, folder: str, batch_id: str, options: RunOptions = DEFAULT_OPTIONS
) -> None:
    """Rebuild and publish Silver and Gold from the same files as :func:`load_text_files`."""
    _, records = _read_latest_text_files(lake, folder, options)
    replace_and_publish(lake, *records, batch_id, options.rule)


def _read_latest_text_files(
    lake: Lake, folder: str, options: RunOptions
) -> tuple[dict[str, str], list[DataFrame]]:
    if options.encoding == DETECT_ENCODING:
        raise FirmlakeError("the encoding of loose files cannot be detected; name it")
    files = list_folder(lake.spark, folder)
    file_names = {
        category: find_latest_text_file(files, category) for category in RECORD_SCHEMAS
    }
    read = partial(
        read_csv, lake.spark, header=options.header, encoding=options.encoding
    )
    return file_names, [
        read(f"{folder}/{file_names[category]}", RECORD_SCHEMAS[category])
        for category in file_names
    ]


def roll_back(lake: Lake, as_of: str) -> None:
    """Restore and publish the last complete run up to ``as_of``. Later versions are retained."""
    gold_version = lake.gold.as_of(as_of)
    if gold_version is None:
        raise MissingDataError(f"{lake.root} had no complete run by {as_of}")
    # Gold is committed last, so the Silver versions as of its batch are the ones it was built from.
    for table in lake.served.values():
        table.commit(table.as_of(gold_version.batch_id))
    lake.publish()


def run_monthly(lake: Lake, landing_files: DataFrame) -> DataFrame:
    """Backfill past deliveries with one run per arrival month and return the run log.

    Each run considers the files that had arrived by the end of its month. Until both categories
    have been delivered, a run only ingests and its row counts are null.
    """
    arrival_time = F.col("modified_at")
    run_log = []
    for month in collect_periods(landing_files, utc_month(arrival_time)):
        _, month_end = month_bounds(month)
        batch_id = new_batch_id(month_end)
        ingested = ingest(
            lake, landing_files.filter(arrival_time < month_end), batch_id
        )
        row_counts = (None, None, None, None)
        if all(lake.bronze.partitions(category) for category in lake.silver):
            rebuild(lake, batch_id)
            row_counts = _count_published_rows(lake)
        run_log.append((month, ingested.consumed, ingested.broken, *row_counts))
    return create_literal_df(lake.spark, run_log, RUN_LOG_SCHEMA)


def _count_published_rows(lake: Lake) -> tuple[int, int, int, int]:
    (row_counts,) = lake.spark.sql(
        """SELECT count_if(source = 'company'), count_if(source = 'partner'),
                  count_if(source = 'gold'), count_if(doc_alvo)
           FROM (SELECT 'company' AS source, false AS doc_alvo FROM IDENTIFIER(:empresa)
                 UNION ALL SELECT 'partner', false FROM IDENTIFIER(:socio)
                 UNION ALL SELECT 'gold', doc_alvo FROM IDENTIFIER(:gold_empresas))""",
        args={name: lake.catalog_name(name) for name in lake.served},
    ).collect()
    return tuple(row_counts)


def medallion_rebuild_from_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild from each category's latest Bronze batch, without ingesting, and return Gold."""
    lake = Lake(spark, root)
    bronze = read_table(spark, data_dir, "bronze_lines")
    latest_batches = require_latest_batches(bronze, list(lake.silver))
    companies, partners = (
        decode(record_lines(bronze, category, latest_batches[category]), schema)
        for category, schema in RECORD_SCHEMAS.items()
    )
    replace_and_publish(lake, companies, partners, new_batch_id())
    return lake.gold.read()


def medallion_monthly_runs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all monthly deliveries into an empty lake and return the run log."""
    return run_monthly(Lake(spark, root), read_table(spark, data_dir, "landing_files"))
