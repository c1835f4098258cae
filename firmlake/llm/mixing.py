"""Mix sources to target weights using Pfair scheduling, without running Python on executors.

Block ``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and is due before
slot ``ceil((k + 1) / w)``. Each slot takes the released block with the earliest deadline. After any
number of slots, every source is then less than one block away from its share (Baruah, Cohen,
Plaxton and Varvel, "Proportionate progress", 1996).

Weights are integer quotas of a period, after which the schedule repeats. Only one period is
simulated slot by slot, and every block's slot is derived from it arithmetically. If a target weight
cannot be expressed as a fraction of a bounded period, the share is based on the rounded weight.
"""

import heapq
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.corpus import first_document_by
from firmlake.operators.ranking import running_total, with_band_offsets
from firmlake.sources.scratch import materialize

MAX_SOURCES = 4096
MAX_PERIOD = 2**20
_BAND_BITS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to relative weights; omitted sources are excluded. By default, a
    source's weight is its size to the power ``1 / temperature``. Weights are normalised over the
    non-empty sources. They are exact if their common denominator is at most ``MAX_PERIOD``.
    Otherwise they are rounded, to at least one slot each, over a period that gives the
    lowest-weight source ``resolution`` slots, capped at about ``MAX_PERIOD`` slots in total.

    Documents are never repeated, so the mix ends once exhausted sources account for more than
    ``dry_weight`` of the total weight. Until then their slots stay empty, so one negligible source
    cannot end the mix. Temperature sampling upweights small sources, so without ``weights`` the
    exhausted sources must also account for more than that fraction of the blocks.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    block_documents: int = 1
    resolution: int = 3000
    dry_weight: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")
        if min(self.temperature, self.block_documents, self.resolution) <= 0:
            raise ValueError(
                "temperature, block_documents and resolution must be positive"
            )
        if not 0 <= self.dry_weight < 1:
            raise ValueError("dry_weight must be at least 0 and below 1")


def schedule_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Assign each ``doc_id`` in ``docs`` a slot in the mix based on its ``source``.

    Returns ``doc_id``, ``source``, the source's scheduled ``weight`` and unrounded ``target``, the
    document's ``block`` in its source, the block's ``release``, ``deadline`` and ``slot``, and
    ``selected``: whether the slot comes before the end of the mix. A source's documents are
    shuffled by a hash of their ids.

    Null is treated as a separate source. Rows are deduplicated by id, keeping the minimum source.
    Documents from excluded sources are not selected and have null schedule columns.
    Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"))
    doc_sources = materialize(
        rows.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"))
    )
    source_sizes = materialize(
        doc_sources.groupBy("source").agg(F.count("*").alias("documents"))
    )
    if source_sizes.count() > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )

    sort_key = F.xxhash64("doc_id", F.lit(config.seed))
    banded = with_band_offsets(
        doc_sources, ["source"], F.shiftright(sort_key, 64 - _BAND_BITS)
    )
    blocks = banded.withColumn(
        "rank", running_total([sort_key, "doc_id"]) - 1
    ).selectExpr("doc_id", "source", f"rank div {config.block_documents} AS block")
    plans = _build_source_plans(source_sizes, config).withColumnRenamed(
        "source", "planned"
    )
    planned_blocks = blocks.join(
        F.broadcast(plans), F.expr("source <=> planned"), "left"
    )
    return planned_blocks.select(
        "doc_id",
        "source",
        F.expr("coalesce(quota / period, 0D) AS weight"),
        F.expr("coalesce(target, 0D) AS target"),
        "block",
        F.expr("block * period div quota AS release"),
        F.expr("((block + 1) * period + quota - 1) div quota AS deadline"),
        _block_to_slot("block").alias("slot"),
        F.coalesce(_block_to_slot("block") < F.col("mix_end"), F.lit(False)).alias(
            "selected"
        ),
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, unchanged, in slot order."""
    slots = schedule_sources(docs, config).filter("selected").select("doc_id", "slot")
    source = F.col("document.source").cast("string")
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    deduplicated = rows.groupBy("doc_id").agg(
        first_document_by(source.isNull(), source)
    )
    return (
        deduplicated.join(slots, "doc_id")
        .orderBy("slot", "doc_id")
        .select("document.*")
    )


def _block_to_slot(block_col: str) -> Column:
    return F.expr(f"{block_col} div quota * period + turns[int({block_col} % quota)]")


def _targets(
    doc_counts: Mapping[str | None, int], config: MixtureConfig
) -> dict[str | None, Fraction]:
    """Return the normalised weight of each active source, ordered by name with null first."""
    weights = config.weights
    if weights is None:
        weights = {
            source: size ** (1 / config.temperature)
            for source, size in doc_counts.items()
        }
    active_sources = sorted(
        filter(weights.get, doc_counts), key=lambda source: (source is not None, source)
    )
    total = sum(Fraction(float(weights[source])) for source in active_sources)
    return {
        source: Fraction(float(weights[source])) / total for source in active_sources
    }


def _compute_quotas(weights: list[Fraction], resolution: int) -> list[int]:
    """Convert normalised weights to integer slot counts, whose sum is the period."""
    approximations = [weight.limit_denominator(MAX_PERIOD) for weight in weights]
    period = math.lcm(*(weight.denominator for weight in approximations))
    # The tolerance only absorbs floating-point error in weights such as 0.1.
    is_exact = all(
        math.isclose(*pair, rel_tol=1e-14) for pair in zip(approximations, weights)
    )
    if not is_exact or period > MAX_PERIOD:
        period = min(MAX_PERIOD, math.ceil(resolution / min(weights)))
    return [max(1, round(weight * period)) for weight in weights]


def _schedule_slots(quotas: list[int]) -> list[list[int]]:
    """Return each source's slots in one period, earliest deadline first, ties by source index."""
    period = sum(quotas)
    source_slots = [[] for _ in quotas]
    ready = []
    waiting = [(0, source) for source in range(len(quotas))]
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            deadline = -(-(len(source_slots[source]) + 1) * period // quotas[source])
            heapq.heappush(ready, (deadline, source))
        _, source = heapq.heappop(ready)
        source_slots[source].append(slot)
        heapq.heappush(
            waiting, (len(source_slots[source]) * period // quotas[source], source)
        )
    return source_slots


def _build_source_plans(source_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's ``target``, ``quota`` and ``turns`` per ``period``, and ``mix_end``."""
    doc_counts = dict(source_sizes.collect())
    targets = _targets(doc_counts, config)
    quotas = _compute_quotas(list(targets.values()), config.resolution)
    columns = {
        "source": pa.array(list(targets), pa.string()),
        "documents": pa.array([doc_counts[source] for source in targets], pa.int64()),
        "target": pa.array(map(float, targets.values()), pa.float64()),
        "quota": pa.array(quotas, pa.int64()),
        "turns": pa.array(_schedule_slots(quotas), pa.list_(pa.int64())),
    }
    plans = (
        source_sizes.sparkSession.createDataFrame(pa.table(columns))
        .withColumn("period", F.lit(sum(quotas)).cast("long"))
        .withColumn("blocks", F.ceil(F.col("documents") / config.block_documents))
        .withColumn("dry_slot", _block_to_slot("blocks"))
    )
    exhaustion_window = Window.orderBy("dry_slot")
    global_window = Window.partitionBy()
    should_stop = F.sum("quota").over(exhaustion_window) > config.dry_weight * F.col(
        "period"
    )
    if config.weights is None:
        should_stop &= F.sum("blocks").over(
            exhaustion_window
        ) > config.dry_weight * F.sum("blocks").over(global_window)
    end_slot = F.when(should_stop, F.col("dry_slot"))
    return plans.withColumn("ends", end_slot).select(
        "source",
        "target",
        "quota",
        "period",
        "turns",
        F.expr("min(ends) OVER () AS mix_end"),
    )
