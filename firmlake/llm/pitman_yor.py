"""A hierarchical Pitman-Yor bigram model (Teh, 2006), fitted by distributed Gibbs sampling.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the
tokens that follow it. Every table contributes one customer to a shared parent restaurant, whose
base distribution is uniform over the vocabulary plus one unknown word::

    P(w | u) = (c(u, w) - d t(u, w) + (s + d t(u)) P(w)) / (s + c(u))

Bigrams ``(u, w)`` are hash-partitioned on both words into a square grid of *cells*, so a frequent
word is spread over a whole row and column. Each word is also assigned to a *home* shard. In each
sweep, the cells send their per-word counts to the home shards, which aggregate them, resample the
parent's table counts and draw the auxiliary variables that make the bigrams conditionally
independent. The cells then use the replies to resample every bigram's table count. The vocabulary
is never truncated, and no single process holds all of it.

A cell's bigrams and a home shard's words never change, so they are written once, bucketed. A sweep
shuffles only table counts, sampled values and running sums.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmlake.llm.arrays import distinct, sorting_order
from firmlake.llm.blocks import (
    BLOCK_SCHEMA,
    BlockStream,
    Columns,
    ShardRouter,
    StoredShards,
    serialize_blocks,
    group_by_kind,
    concatenate,
    coalesce_blocks,
    write_blocks,
    take,
    deserialize_block,
)
from firmlake.llm.corpus import corpus_bytes, select_document_texts
from firmlake.llm.lm_scoring import BigramModel, WeightLayout, hash_bigrams, hash_tokens
from firmlake.llm.seating import sample_tables
from firmlake.llm.workers import Batches, map_batches, map_texts
from firmlake.sources.scratch import TemporaryFolder

_TEXT_BATCH_BYTES = 2**23

# Per-word statistics that a home shard can send to a cell.
_STATISTIC_DTYPES = {
    "customers": np.int64,
    "tables": np.int64,
    "mass": np.float32,
    "drawn_mass": np.float32,
    "openness": np.float32,
}


@dataclass(frozen=True)
class PitmanYorConfig:
    """Prior hyperparameters for the contexts and their parent, and the sampling schedule.

    Sampling starts with one table per bigram. After ``burn_in`` sweeps, each restaurant's
    predictive probabilities are averaged over ``samples`` Gibbs samples.
    """

    discount: float = 0.85
    strength: float = 30.0
    parent_discount: float = 0.6
    parent_strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )


class _ParentTotals(NamedTuple):
    """Aggregate statistics of the parent restaurant, plus the corpus size."""

    words: float = 0
    tokens: float = 0
    customers: float = 0
    tables: float = 0
    drawn_mass: float = 0


def fit_pitman_yor(
    docs: DataFrame, prior: PitmanYorConfig = PitmanYorConfig(), cell_bytes: int = 2**23
) -> BigramModel:
    """Fit the model on every token in ``docs``, as tokenized by :func:`lm_scoring.hash_tokens`.

    A null or empty text yields only the end token, and duplicate rows are counted each time. With
    no documents, the unknown word has probability 1. ``cell_bytes`` is the amount of text whose
    bigrams one task holds at a time. The result is deterministic for a given seed and
    ``cell_bytes``.
    """
    spark = docs.sparkSession
    texts_df = select_document_texts(docs)
    grid_side = math.isqrt(corpus_bytes(texts_df) // cell_bytes) + 2
    sampler = _Sampler(prior, grid_side)
    cell_router = sampler.to_cells
    home_router = sampler.to_homes
    counts_df = cell_router.deliver(
        map_texts(texts_df, sampler.count, BLOCK_SCHEMA, _TEXT_BATCH_BYTES)
    )
    parent, unknown_prob = _ParentTotals(), 0.0

    with TemporaryFolder(spark, "grid") as grid_dir, ExitStack() as previous_sweep:
        cells = StoredShards.build(
            counts_df, sampler.open_cell, cell_router.shards, f"{grid_dir}/cells"
        )
        words_df = home_router.deliver(
            map_batches(cells.blocks, sampler.list_words, BLOCK_SCHEMA)
        )
        home_shards = StoredShards.build(
            words_df, sampler.open_home, home_router.shards, f"{grid_dir}/homes"
        )
        pending_df = map_batches(cells.blocks, sampler.seat, BLOCK_SCHEMA)

        # Checkpoint each sweep before deleting the previous one.
        for sweep in range(prior.burn_in + prior.samples):
            with ExitStack() as current_sweep:
                sweep_dir = current_sweep.enter_context(TemporaryFolder(spark, "sweep"))
                state_df = write_blocks(pending_df, f"{sweep_dir}/seated")
                previous_sweep.close()
                previous_sweep.push(current_sweep.pop_all())

            reports_df = home_router.deliver(state_df.filter("kind = 'reports'"))
            resample_fn = partial(sampler.reseat_parent, sweep=sweep, before=parent)
            replies_df = write_blocks(
                home_shards.meet(reports_df, resample_fn), f"{sweep_dir}/replies"
            )
            parent = _aggregate_parent_totals(replies_df)
            if sweep >= prior.burn_in:
                unknown_prob += sampler.parent_probability(0.0, parent) / prior.samples
            word_stats_df = cell_router.deliver(replies_df.filter("kind != 'totals'"))
            cell_inputs_df = state_df.filter("kind = 'seating'").union(word_stats_df)
            resample_fn = partial(sampler.reseat, sweep=sweep, parent=parent)
            pending_df = cells.meet(cell_inputs_df, resample_fn)

        layout = WeightLayout.for_corpus(int(parent.tokens), grid_side * grid_side // 2)
        publish_fn = partial(
            sampler.publish, parent=parent, unknown=unknown_prob, layout=layout
        )
        weights_df = write_blocks(cells.meet(cell_inputs_df, publish_fn))
    return BigramModel(
        weights_df,
        layout,
        int(parent.tokens),
        int(parent.words),
        math.log10(unknown_prob),
    )


def _aggregate_parent_totals(replies_df: DataFrame) -> _ParentTotals:
    def deserialize_totals(batches: Batches) -> Batches:
        for batch in batches:
            totals = np.array(
                [deserialize_block(block.as_py())["totals"] for block in batch["block"]]
            )
            yield pa.record_batch(list(totals.T), _ParentTotals._fields)

    schema = ", ".join(f"{name} double" for name in _ParentTotals._fields)
    sums = (
        map_batches(replies_df.filter("kind = 'totals'"), deserialize_totals, schema)
        .groupBy()
        .sum()
        .first()
    )
    return _ParentTotals(*(total or 0 for total in sums))


def _count_dishes(pairs: Columns) -> Columns:
    """Sum customers per distinct bigram, encoding each as two indices into distinct ``words``."""
    all_words = np.concatenate([pairs["context"], pairs["word"]])
    words, indices = distinct(all_words)
    context_indices, word_indices = indices.reshape(2, -1)
    bigrams, bigram_indices = distinct(context_indices * len(words) + word_indices)
    return {
        "words": words,
        "context": (bigrams // len(words)).astype(np.int32),
        "word": (bigrams % len(words)).astype(np.int32),
        "customers": _sums(bigram_indices, pairs["customers"], len(bigrams)),
    }


def _sums(indices: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, counts, size).astype(np.int64)


def _iter_cells(batches: Batches) -> Iterator[tuple[int, Columns]]:
    for cell_id, _, block in (row for batch in batches for row in zip(*batch.columns)):
        yield cell_id.as_py(), deserialize_block(block.as_py())


def _sort_by_cell_and_position(records: Columns) -> Columns:
    """Sort records into the home shard's stored order, so reports can omit the word keys."""
    return take(
        records,
        sorting_order(records["cell"].astype(np.int64) << 32 | records["place"]),
    )


@dataclass(frozen=True)
class _Sampler:
    """Executor-side steps. Draws are seeded by sweep and shard, so retries are deterministic."""

    prior: PitmanYorConfig
    side: int

    @property
    def to_cells(self) -> ShardRouter:
        return ShardRouter(self.side**2)

    @property
    def to_homes(self) -> ShardRouter:
        """Router for the home shards. Their count is a multiple of ``side``, so a cell exchanges
        data only with the home shards of its row and column."""
        return ShardRouter(self.side * math.ceil(self.side / 4))

    def parent_probability(
        self, mass: np.ndarray | float, parent: _ParentTotals
    ) -> np.ndarray | float:
        total = self.prior.parent_strength + parent.customers
        return (mass + self._new_word_mass(parent)) / total

    def _new_word_mass(self, parent: _ParentTotals) -> float:
        backoff_mass = (
            self.prior.parent_strength + self.prior.parent_discount * parent.tables
        )
        return backoff_mass / (parent.words + 1)

    def count(self, _ids: np.ndarray, texts: list[bytes]) -> Batches:
        """Pre-aggregate a batch's bigrams before the shuffle to avoid skew from frequent ones."""
        words, indices = distinct(hash_tokens(texts)[0])
        bigrams, customers = np.unique(
            np.roll(indices, 1) << 32 | indices, return_counts=True
        )
        context = words[bigrams >> 32]
        word = words[bigrams.astype(np.int32)]
        cell_ids = context % self.side * self.side + word % self.side
        pairs = {"context": context, "word": word, "customers": customers}
        yield self.to_cells.send("pairs", cell_ids, pairs)

    def open_cell(self, cell_id: int, blocks: BlockStream) -> Batches:
        running_counts: Columns = {}
        for chunk in coalesce_blocks(pairs for _, pairs in blocks):
            cell = _count_dishes(concatenate([running_counts, chunk]))
            running_counts = {
                column: cell["words"][cell[column]] for column in ("context", "word")
            }
            running_counts["customers"] = cell["customers"]
        yield serialize_blocks("cell", [(cell_id, cell)])

    def list_words(self, batches: Batches) -> Batches:
        for cell_id, cell in _iter_cells(batches):
            customers = _sums(cell["context"], cell["customers"], len(cell["words"]))
            yield self._send_home(
                "words", cell_id, cell, word=cell["words"], customers=customers
            )

    def open_home(self, home_id: int, blocks: BlockStream) -> Batches:
        """Map each (cell, position) to its word. The lowest-numbered cell with a word owns it."""
        entries = _sort_by_cell_and_position(group_by_kind(blocks)["words"])
        words, word_indices = distinct(entries["word"])
        owner_cell = np.full(len(words), self.side**2, np.int32)
        np.minimum.at(owner_cell, word_indices, entries["cell"])
        home_shard = {
            "word": word_indices,
            "speaks_for": owner_cell[word_indices] == entries["cell"],
            "customers": _sums(word_indices, entries["customers"], len(words)),
        }
        yield serialize_blocks("home", [(home_id, home_shard)])

    def seat(self, batches: Batches) -> Batches:
        for cell_id, cell in _iter_cells(batches):
            state = {
                "tables": np.ones_like(cell["customers"]),
                "tables_sum": np.zeros_like(cell["customers"]),
                "context_tables_sum": np.zeros(len(cell["words"]), np.int64),
                "probability_sum": np.zeros(len(cell["words"]), np.float32),
            }
            yield from self.report(cell_id, cell, state)

    def report(self, cell_id: int, cell: Columns, state: Columns) -> Batches:
        """Emit a cell's state for the next sweep and its per-word counts for the home shards."""
        yield serialize_blocks("seating", [(cell_id, state)])
        tables, parent_customers = (
            _sums(cell[column], state["tables"], len(cell["words"]))
            for column in ("context", "word")
        )
        yield self._send_home(
            "reports", cell_id, cell, tables=tables, sent_up=parent_customers
        )

    def _send_home(
        self, kind: str, cell_id: int, cell: Columns, **word_columns: np.ndarray
    ) -> pa.RecordBatch:
        num_words = len(cell["words"])
        source = {
            "cell": np.full(num_words, cell_id, np.int32),
            "place": np.arange(num_words),
        }
        return self.to_homes.send(
            kind, cell["words"] % self.to_homes.shards, source | word_columns
        )

    def reseat_parent(
        self, home_id: int, blocks: BlockStream, sweep: int, before: _ParentTotals
    ) -> Batches:
        prior = self.prior
        blocks_by_kind = group_by_kind(blocks)
        home_shard = blocks_by_kind["home"]
        reports = _sort_by_cell_and_position(blocks_by_kind.pop("reports"))
        word_indices = home_shard["word"]
        customers = home_shard["customers"]
        num_words = len(home_shard["customers"])
        tables, parent_customers = (
            _sums(word_indices, reports[name], num_words)
            for name in ("tables", "sent_up")
        )

        # All home shards draw the same value for the parent, which starts at about one table per word.
        new_table_weight = prior.parent_discount
        if sweep:
            shape = prior.parent_strength / prior.parent_discount + before.tables
            new_table_weight *= np.random.default_rng([prior.seed, sweep]).gamma(
                shape
            ) / (before.words + 1)
        rng = np.random.default_rng([prior.seed, sweep, 1, home_id])
        parent_tables = sample_tables(
            parent_customers,
            np.full(num_words, new_table_weight),
            prior.parent_discount,
            rng,
        )
        mass = parent_customers - prior.parent_discount * parent_tables
        drawn_mass = rng.gamma(mass)
        context_weight = prior.discount * rng.gamma(
            prior.strength / prior.discount + tables
        )

        totals = [
            num_words,
            customers.sum(),
            parent_customers.sum(),
            parent_tables.sum(),
            drawn_mass.sum(),
        ]
        yield serialize_blocks("totals", [(home_id, {"totals": np.array(totals)})])
        word_stats = {
            "customers": customers,
            "tables": tables,
            "mass": mass,
            "drawn_mass": drawn_mass,
            "openness": context_weight,
        }
        for name, mask in self._needed(
            sweep, reports, home_shard["speaks_for"]
        ).items():
            values = word_stats[name].astype(_STATISTIC_DTYPES[name])[
                word_indices[mask]
            ]
            replies = {"place": reports["place"][mask], "value": values}
            yield self.to_cells.send(name, reports["cell"][mask], replies)

    def _needed(self, sweep: int, reports: Columns, is_owner: np.ndarray) -> Columns:
        """Map each statistic used after this sweep to a mask of the reports that need it."""
        is_context = reports["tables"] > 0
        is_word = reports["sent_up"] > 0
        if sweep == self.prior.burn_in + self.prior.samples - 1:
            masks = {"customers": is_owner}
        else:
            masks = {"openness": is_context, "drawn_mass": is_word}
        if sweep >= self.prior.burn_in:
            masks |= {"tables": is_context | is_owner, "mass": is_word | is_owner}
        return masks

    def reseat(
        self, cell_id: int, blocks: BlockStream, sweep: int, parent: _ParentTotals
    ) -> Batches:
        is_sample = sweep >= self.prior.burn_in
        cell, state, word_stats = self._informed(blocks, parent, is_sample)
        new_word_mass = self._new_word_mass(parent)
        total_mass = parent.drawn_mass + new_word_mass * (parent.words + 1)
        sampled_prob = (word_stats["drawn_mass"] + new_word_mass) / total_mass
        new_table_weight = (
            word_stats["openness"][cell["context"]] * sampled_prob[cell["word"]]
        )
        rng = np.random.default_rng([self.prior.seed, sweep, 2, cell_id])
        state["tables"] = sample_tables(
            cell["customers"], new_table_weight, self.prior.discount, rng
        )
        yield from self.report(cell_id, cell, state)

    def publish(
        self,
        _: int,
        blocks: BlockStream,
        parent: _ParentTotals,
        unknown: float,
        layout: WeightLayout,
    ) -> Batches:
        """Emit the averaged predictive probabilities as :class:`BigramModel` weights."""
        prior = self.prior
        cell, state, word_stats = self._informed(blocks, parent, is_sample=True)
        context_indices = cell["context"]
        word_indices = cell["word"]
        parent_prob = state["probability_sum"].astype(np.float64) / prior.samples
        backoff_mass = (
            prior.strength
            + prior.discount * state["context_tables_sum"] / prior.samples
        )
        backoff_weight = backoff_mass / (prior.strength + word_stats["customers"])

        # Every word has a positive customer count, but only its owner cell receives it.
        is_owner = word_stats["customers"] > 0
        weights = np.log10(parent_prob / unknown * backoff_weight)[is_owner]
        keys = cell["words"][is_owner]
        counts = word_stats["customers"][is_owner]
        yield from layout.send(keys, weights, counts, are_words=True)

        discounted_counts = (
            cell["customers"] - prior.discount * state["tables_sum"] / prior.samples
        )
        weights = np.log10(
            1
            + discounted_counts
            / (backoff_mass[context_indices] * parent_prob[word_indices])
        )
        keys = hash_bigrams(cell["words"][context_indices], cell["words"][word_indices])
        yield from layout.send(keys, weights, cell["customers"], are_words=False)

    def _informed(
        self, blocks: BlockStream, parent: _ParentTotals, is_sample: bool
    ) -> tuple[Columns, Columns, Columns]:
        """Return the cell, its sampler state and its per-word statistics (0 where not needed).
        If ``is_sample`` is set, add the current sample to the state's running sums."""
        blocks_by_kind = group_by_kind(blocks)
        cell = blocks_by_kind.pop("cell")
        state = blocks_by_kind.pop("seating")
        word_stats = {
            name: np.zeros(len(cell["words"]), dtype)
            for name, dtype in _STATISTIC_DTYPES.items()
        }
        for name, replies in blocks_by_kind.items():
            word_stats[name][replies["place"]] = replies["value"]
        if is_sample:
            state["tables_sum"] += state["tables"]
            state["context_tables_sum"] += word_stats["tables"]
            state["probability_sum"] += self.parent_probability(
                word_stats["mass"], parent
            )
        return cell, state, word_stats
