"""Pack related documents into the same training sequence using lexical retrieval.

Each sequence starts with a seed document and is filled with the seed's top unused BM25 neighbours
from the whole corpus. A document that overflows is split and its remainder stays unused, so only
the final sequence needs padding. See Staniszewski et al., "Structured packing in LLM training"
(2023).

The index is sharded. In each pass a bounded batch of seeds queries every shard, and the seeds then
claim their neighbours sequentially, so nothing is assigned twice. A seed whose candidates were
exhausted by other seeds claims nothing and retries in a later pass. Once the remaining documents
fit in one shard, a single task packs them. A seed's search prunes groups of documents that cannot
score high enough, such as those in other languages. The seed is compared with all other unused
documents, mostly through a cheap score bound, so the running time is quadratic. The driver holds
only one pass's queries and one bit per document; it never collects rankings.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from firmlake.llm.bm25 import (
    MAX_DOCUMENTS,
    BestMatches,
    Bm25Index,
    CorpusStatistics,
    CountedTerms,
    extract_doc_numbers,
)
from firmlake.llm.corpus import select_document_texts
from firmlake.llm.tokenizing import Tokens, Vocabulary
from firmlake.llm.workers import Batches, in_portions, map_batches, map_texts
from firmlake.operators.ranking import running_total, with_band_offsets
from firmlake.sources.scratch import (
    TemporaryFolder,
    intermediate_path,
    materialize,
    materialize_and_release,
)

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Minimum shard capacity charged per document, which caps the number of documents in a shard.
_MIN_DOCUMENT_LOAD = 64

# Seed count times search depth, which caps the matches collected per pass. These settings only
# affect the number of passes; a seed gets its top neighbours at any depth.
_MATCHES_PER_PASS = 2**22
_INITIAL_SEARCH_DEPTH = 128
_CONTENDED_SEARCH_DEPTH = 4096

_DOCUMENT_BATCH_SIZE = 2**16
_TERM_BATCH_BYTES = 2**17
_WEIGHT_BATCH_BYTES = 2**25

# Weights and matches compress poorly, and compressing them takes longer than writing them.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_INDEX_OPTIONS = {**_UNCOMPRESSED_OPTIONS, "parquet.block.size": 2**21}

_BAND_BITS = 12
_ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, ids binary, terms binary, counts array<int>"
)
_PLACEMENT_SCHEMA = "document long, start long, length long, sequence long, offset long"
_CLAIM_SCHEMA = f"{_PLACEMENT_SCHEMA}, number long, is_last boolean, stalled long"
_POSTINGS_SCHEMA = "number long, terms binary, weights binary, query binary"
_WEIGHT_TYPE = np.dtype("<f4")

# Spark sorts an array much faster when its elements are declared non-nullable.
_SEARCH_RESULT_SCHEMA = StructType(
    [
        *(StructField(name, LongType()) for name in ("turn", "number", "cutoff")),
        StructField("matches", ArrayType(LongType(), containsNull=False)),
    ]
)


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 4096,
    query_terms: int = 32,
    shard_windows: int = 512,
) -> DataFrame:
    """Pack documents, each terminated by ``end_id``, into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within its document,
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), the ``offset`` within that sequence,
    and ``ids`` (binary, 32-bit little-endian). Every token belongs to exactly one piece.

    A null or empty text encodes to just ``end_id``, and a long text spans several sequences.
    Duplicate rows are packed separately. Score ties are broken by id, so the result is
    deterministic. A seed's query is its ``query_terms`` highest-weighted terms. ``shard_windows``
    is the maximum number of sequences one task holds, and the number that share the upper 32 bits
    of ``sequence_id``; it does not limit the search. Raises ``ValueError`` if there are more than
    ``MAX_DOCUMENTS`` documents.
    """
    vocabulary.require_id(end_id)
    if min(window, query_terms, shard_windows) < 1:
        raise ValueError("window, query_terms and shard_windows must be positive")
    encode_fn = partial(_encode_chunk, vocabulary=vocabulary, end_id=end_id)
    tokenized_df = map_texts(select_document_texts(docs), encode_fn, _ENCODED_SCHEMA)
    keyed_df = tokenized_df.withColumn("document", F.monotonically_increasing_id())
    encoded_df = materialize(keyed_df, compression="zstd")
    corpus_stats = _compute_corpus_statistics(encoded_df, vocabulary)
    if corpus_stats.documents > MAX_DOCUMENTS:
        raise ValueError(f"cannot pack more than {MAX_DOCUMENTS} documents")
    placements_df = _Packer(vocabulary, corpus_stats, window, query_terms).place(
        encoded_df, window * shard_windows
    )

    def upcast_ids(batches: Batches) -> Batches:
        for batch in in_portions(batches, "ids"):
            ids = Tokens.from_column(batch["ids"], vocabulary.id_type).column()
            yield batch.drop_columns("ids").append_column("ids", ids)

    bytes_per_id = vocabulary.id_type.itemsize
    pieces_df = encoded_df.join(
        placements_df.hint("shuffle_hash"), "document"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "n_tokens AS doc_tokens",
        f"shiftleft(sequence div {shard_windows}, 32) + sequence % {shard_windows} AS sequence_id",
        "offset",
        f"substring(ids, int(start * {bytes_per_id} + 1), int(length * {bytes_per_id})) AS ids",
    )
    return map_batches(pieces_df, upcast_ids, PIECE_SCHEMA)


class _RollingCheckpoint(TemporaryFolder):
    """Keeps the latest version of a table, deleting the previous one only after a durable write."""

    _version = 0

    def replace(self, df: DataFrame, **options: int | str) -> DataFrame:
        self._version += 1
        checkpoint_df = materialize_and_release(
            df, f"{self.path}/{self._version}", **options
        )
        self.remove(f"{self.path}/{self._version - 1}")
        return checkpoint_df


class _Packer(NamedTuple):
    """Assigns pieces to sequences. An unused document has unpacked tokens from ``start`` onward."""

    vocabulary: Vocabulary
    corpus: CorpusStatistics
    window: int
    query_terms: int

    def place(self, encoded_df: DataFrame, shard_tokens: int) -> DataFrame:
        """Return one row per :class:`Piece`, numbering sequences in the order they are filled."""
        spark, paths = encoded_df.sparkSession, []
        unused = encoded_df.withColumn("start", F.lit(0).cast("long"))
        num_docs, num_tokens, load = _measure_remaining(unused)
        if load <= shard_tokens:
            return self._finish(unused, 0)

        index_checkpoint, state_checkpoint, ranking_checkpoint = (
            _RollingCheckpoint(spark, "packing") for _ in range(3)
        )
        with index_checkpoint, state_checkpoint, ranking_checkpoint:
            index_df, indexed_load = (
                index_checkpoint.replace(self._index(encoded_df), **_INDEX_OPTIONS),
                load,
            )
            unused, next_sequence, depth = (
                index_df.drop("terms", "weights", "query"),
                0,
                _INITIAL_SEARCH_DEPTH,
            )
            index_df = index_df.select("number", "terms", "weights", "query")
            used_up = np.zeros(num_docs // 8 + 1, np.uint8)
            while load > shard_tokens:
                # Compact the index only once it has halved, so all versions total at most 2x its size.
                if load <= indexed_load // 2:
                    index_df = map_batches(
                        index_df,
                        partial(_filter_unused, used_up=used_up),
                        _POSTINGS_SCHEMA,
                    )
                    index_df, indexed_load = (
                        index_checkpoint.replace(index_df, **_INDEX_OPTIONS),
                        load,
                    )
                max_seeds = max(
                    1, min(_MATCHES_PER_PASS // depth, num_tokens // self.window + 1)
                )
                top_k = min(num_docs, max(depth, _MATCHES_PER_PASS // max_seeds))
                seeds = _select_seeds(unused, index_df, max_seeds)
                ranked_df = self._rank(
                    seeds, index_df, used_up, num_docs, top_k, ranking_checkpoint
                )
                paths.append(intermediate_path(spark))
                pending_claims_df = self._claim(
                    unused, ranked_df, top_k == num_docs, next_sequence
                )
                claims_df = materialize_and_release(pending_claims_df, paths[-1])

                num_seeds = min(max_seeds, num_docs)
                last_sequence, num_stalled = claims_df.agg(
                    F.max("sequence"), F.max("stalled")
                ).head()
                next_sequence, num_stalled = (
                    (next_sequence, num_seeds)
                    if last_sequence is None
                    else (last_sequence + 1, num_stalled)
                )
                if num_stalled > num_seeds / 3:
                    depth = min(4 * depth, max(_CONTENDED_SEARCH_DEPTH, self.window))
                elif num_stalled < num_seeds / 16:
                    depth = max(depth // 2, _INITIAL_SEARCH_DEPTH)
                completed_docs = (
                    claims_df.filter("is_last")
                    .select("number")
                    .toArrow()["number"]
                    .to_numpy()
                )
                np.bitwise_or.at(
                    used_up,
                    completed_docs >> 3,
                    (1 << (completed_docs & 7)).astype(np.uint8),
                )
                unused = state_checkpoint.replace(_remove_claimed(unused, claims_df))
                num_docs, num_tokens, load = _measure_remaining(unused)

            remaining_df = encoded_df.join(
                F.broadcast(unused.select("document", "start")), "document"
            )
            paths.append(intermediate_path(spark))
            materialize(self._finish(remaining_df, next_sequence), paths[-1])
        return spark.read.schema(_PLACEMENT_SCHEMA).parquet(*paths)

    def _index(self, encoded_df: DataFrame) -> DataFrame:
        """Build the index: each document's weighted terms, query and deterministic ``number``.

        Rows are in pseudorandom order, so any contiguous range is a representative corpus sample.
        Term weights are computed after the shuffle because counts compress well and weights do not.
        """
        id_type = self.vocabulary.id_type

        def compute_weights(batches: Batches) -> Batches:
            for batch in in_portions(batches, "terms", _TERM_BATCH_BYTES):
                terms = Tokens.from_column(batch["terms"], id_type)
                counts = batch["counts"].flatten().to_numpy()
                counted_terms = CountedTerms(
                    terms, counts, batch["n_tokens"].to_numpy()
                )
                index = Bm25Index(counted_terms, self.corpus)
                _, weights, sizes = index.weighted_terms()
                yield (
                    batch.select(["document", "n_tokens", "number", "terms"])
                    .append_column(
                        "weights", Tokens(weights, sizes).column(_WEIGHT_TYPE)
                    )
                    .append_column(
                        "query", index.queries(self.query_terms).column(id_type)
                    )
                )

        keys_df = encoded_df.select(
            "document", "doc_id", "n_tokens", F.xxhash64("ids").alias("digest")
        )
        band = F.shiftright(F.xxhash64("doc_id"), 64 - _BAND_BITS)
        numbered_df = with_band_offsets(keys_df, [], band).select(
            "document",
            "n_tokens",
            (running_total(["doc_id", "digest"]) - 1).alias("number"),
        )
        term_counts_df = encoded_df.select("document", "terms", "counts")
        joined_df = term_counts_df.join(numbered_df.hint("shuffle_hash"), "document")
        randomized_df = joined_df.sortWithinPartitions(F.xxhash64("number"))
        weighted_df = map_batches(
            randomized_df,
            compute_weights,
            f"document long, n_tokens long, {_POSTINGS_SCHEMA}",
        )
        return weighted_df.withColumn("start", F.lit(0).cast("long"))

    def _rank(
        self,
        seeds: pa.Table,
        index_df: DataFrame,
        used_up: np.ndarray,
        documents: int,
        depth: int,
        checkpoint: _RollingCheckpoint,
    ) -> DataFrame:
        """Return each seed's ``turn``, ``number`` and exact top ``depth`` unused ``matches``.

        Each shard first returns only its expected share of the matches. Seeds that may have missed
        a match as a result are retried at full depth on every shard.
        """
        sc = index_df.sparkSession.sparkContext
        query_broadcast = sc.broadcast((seeds, used_up))
        ranked_df = checkpoint.replace(
            self._search(query_broadcast, index_df, depth, documents),
            **_UNCOMPRESSED_OPTIONS,
        )
        query_broadcast.destroy()
        retry_indices = (
            ranked_df.filter("NOT is_exact").select("turn").toArrow()["turn"]
        )
        if len(retry_indices):
            query_broadcast = sc.broadcast((seeds.take(retry_indices), used_up))
            retry_df = self._search(query_broadcast, index_df, depth, None)
            ranked_df = checkpoint.replace(
                ranked_df.filter("is_exact").union(retry_df), **_UNCOMPRESSED_OPTIONS
            )
            query_broadcast.destroy()
        return ranked_df.drop("is_exact")

    def _search(
        self,
        query_broadcast: Broadcast,
        index_df: DataFrame,
        depth: int,
        documents: int | None,
    ) -> DataFrame:
        """Search all shards, merge their :class:`BestMatches` and set ``is_exact`` per ranking."""
        id_type = self.vocabulary.id_type
        corpus_stats = self.corpus

        def search_shard(batches: Batches) -> Batches:
            seeds, used_up = query_broadcast.value
            seeds = seeds.combine_chunks().to_batches()[0]
            queries = Tokens.from_column(seeds["query"], id_type)
            best_matches = BestMatches(queries, depth, corpus_stats, documents)
            for chunk in _coalesce_batches(_filter_unused(batches, used_up)):
                terms = Tokens.from_column(chunk["terms"], id_type)
                weights = Tokens.from_column(chunk["weights"], _WEIGHT_TYPE).ids
                best_matches.add(chunk["number"].to_numpy(), terms, weights)
            for seed_indices, cutoffs, counts, matches in best_matches.found():
                match_lists = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(counts)), matches
                )
                turns, doc_numbers = (
                    seeds[name].take(seed_indices) for name in ("turn", "number")
                )
                yield pa.record_batch(
                    [turns, doc_numbers, cutoffs, match_lists],
                    _SEARCH_RESULT_SCHEMA.names,
                )

        shards_df = index_df.drop("query").coalesce(
            index_df.sparkSession.sparkContext.defaultParallelism
        )
        results_df = map_batches(
            shards_df, search_shard, _SEARCH_RESULT_SCHEMA
        ).repartition("turn")
        top_matches = F.slice(
            F.sort_array(F.flatten(F.collect_list("matches"))), 1, depth
        )
        merged_df = results_df.groupBy("turn", "number").agg(
            top_matches.alias("matches"), F.min("cutoff").alias("cutoff")
        )
        is_exact = f"coalesce(get(matches, {depth - 1}) <= cutoff, false) AS is_exact"
        return merged_df.selectExpr("turn", "number", "matches", is_exact)

    def _claim(
        self, unused: DataFrame, ranked_df: DataFrame, whole: bool, first_sequence: int
    ) -> DataFrame:
        """Run :func:`claim_neighbours` in one task of bounded size, starting at ``first_sequence``.

        ``is_last`` marks a document's final piece, and ``stalled`` is the number of stalled seeds.
        """
        window = self.window

        def resolve_claims(seeds: pa.Table, candidates: pa.Table) -> pa.Table:
            seeds = seeds.sort_by("turn")
            candidates = candidates.sort_by("document").combine_chunks()
            neighbours = extract_doc_numbers(
                pc.list_flatten(seeds["matches"]).to_numpy()
            )
            doc_lengths = candidates["n_tokens"].to_numpy()
            pieces, num_stalled = claim_neighbours(
                doc_lengths - candidates["start"].to_numpy(),
                pc.index_in(seeds["number"], candidates["number"]).to_numpy(),
                pc.index_in(neighbours, candidates["number"])
                .to_numpy()
                .reshape(len(seeds), -1),
                window,
                whole,
            )
            placements = _to_placements(pieces, candidates, first_sequence)
            row_indices = np.searchsorted(
                candidates["document"].to_numpy(), placements["document"].to_numpy()
            )
            is_last = (
                pc.add(placements["start"], placements["length"]).to_numpy()
                == doc_lengths[row_indices]
            )
            return (
                placements.append_column(
                    "number", candidates["number"].take(row_indices)
                )
                .append_column("is_last", pa.array(is_last))
                .append_column(
                    "stalled", pa.array(np.full(len(row_indices), num_stalled))
                )
            )

        matches_df = ranked_df.select(
            F.explode(F.array_append("matches", F.col("number"))).alias("one")
        )
        candidate_keys_df = matches_df.select(
            F.col("one").bitwiseAND(MAX_DOCUMENTS).alias("number")
        ).distinct()
        candidates_df = unused.join(
            candidate_keys_df.hint("shuffle_hash"), "number"
        ).repartition(1)

        # The rankings are already materialized, so the task reads them directly without a shuffle.
        return (
            ranked_df.coalesce(1)
            .groupBy()
            .cogroup(candidates_df.groupBy())
            .applyInArrow(resolve_claims, _CLAIM_SCHEMA)
        )

    def _finish(self, remaining_df: DataFrame, first_sequence: int) -> DataFrame:
        """Pack the remaining documents, which fit in one task, starting at ``first_sequence``."""

        def pack_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by(
                [(name, "ascending") for name in ("doc_id", "ids", "start")]
            )
            documents = Tokens.from_column(shard["ids"], self.vocabulary.id_type)
            index = Bm25Index(documents, self.corpus)
            score_fn = partial(index.scores_like, query_terms=self.query_terms)
            lengths = documents.lengths - shard["start"].to_numpy()
            return _to_placements(
                list(fill_windows(lengths, score_fn, self.window)),
                shard,
                first_sequence,
            )

        single_group = (
            remaining_df.drop("terms", "counts")
            .withColumn("shard", F.lit("last"))
            .groupBy("shard")
        )
        return single_group.applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def claim_neighbours(
    lengths: np.ndarray,
    seeds: np.ndarray,
    rankings: np.ndarray,
    window: int,
    whole: bool,
) -> tuple[list[Piece], int]:
    """Fill each seed's sequence from its ranking. Return the pieces and the stalled seed count.

    A seed that cannot fill its sequence stalls and stays unused, unless ``whole`` is set: the
    rankings then cover all remaining documents, so a retry would find no more candidates.
    """
    remaining = lengths.copy()
    pieces = []
    sequence = 0
    num_stalled = 0
    for seed, ranking in zip(seeds.tolist(), rankings):
        if not remaining[seed]:
            continue
        candidates = ranking[(remaining[ranking] > 0) & (ranking != seed)]
        capacity = -remaining[seed] % window
        cumulative_lengths = np.append(0, np.cumsum(remaining[candidates]))
        if cumulative_lengths[-1] < capacity and not whole:
            num_stalled += 1
            continue
        offset = 0
        for document in [
            seed,
            *candidates[: np.searchsorted(cumulative_lengths, capacity)].tolist(),
        ]:
            # Keep packing a split neighbour as long as its remainder fills a whole sequence.
            while remaining[document] and (
                document == seed or offset or remaining[document] >= window
            ):
                start = lengths[document] - remaining[document]
                length = min(remaining[document], window - offset)
                pieces.append(Piece(document, start, length, sequence, offset))
                remaining[document] -= length
                sequence, offset = divmod(sequence * window + offset + length, window)
    return pieces, num_stalled


def fill_windows(
    lengths: np.ndarray, score_fn: Callable[[int], np.ndarray], window: int
) -> Iterator[Piece]:
    """Greedily pack a shard. Each seed is the document just split, or else the longest unused."""
    unused = np.ones(len(lengths), bool)
    seeds_by_length = (
        seed for seed in np.argsort(-lengths, kind="stable").tolist() if unused[seed]
    )
    doc_lengths, sequence, seed, start = (
        lengths.tolist(),
        0,
        next(seeds_by_length, None),
        0,
    )

    def iter_seed_and_neighbours(seed: int) -> Iterator[int]:
        yield seed
        candidates = np.flatnonzero(unused)
        yield from candidates[np.argsort(-score_fn(seed)[candidates], kind="stable")]

    while seed is not None:
        offset = 0
        for document in iter_seed_and_neighbours(seed):
            unused[document] = False
            length = min(doc_lengths[document] - start, window - offset)
            yield Piece(document, start, length, sequence, offset)
            offset = offset + length
            start = (start + length) % doc_lengths[document]
            if offset == window:
                break
        sequence, seed = sequence + 1, (
            document if start else next(seeds_by_length, None)
        )


def _encode_chunk(
    doc_ids: np.ndarray, texts: list[bytes], vocabulary: Vocabulary, end_id: int
) -> Batches:
    documents = vocabulary.encode(texts, end_id)
    terms, counts, _ = CountedTerms.of(documents)
    offsets = np.append(terms.starts, len(counts))
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": documents.lengths,
            "ids": documents.column(vocabulary.id_type),
            "terms": terms.column(vocabulary.id_type),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _compute_corpus_statistics(
    encoded_df: DataFrame, vocabulary: Vocabulary
) -> CorpusStatistics:
    """Compute statistics over all documents. The collect is bounded by the vocabulary size."""

    def count_terms(batches: Batches) -> Batches:
        counts = np.zeros(vocabulary.size, np.int64)
        for batch in in_portions(batches, "terms"):
            terms = Tokens.from_column(batch["terms"], vocabulary.id_type).ids
            counts += np.bincount(terms, minlength=vocabulary.size)
        terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": terms, "documents": counts[terms]})

    partial_counts_df = map_batches(
        encoded_df.select("terms"), count_terms, "term long, documents long"
    )
    doc_frequencies = np.zeros(vocabulary.size, np.int64)
    for term, num_docs in partial_counts_df.groupBy("term").sum("documents").collect():
        doc_frequencies[term] = num_docs
    return CorpusStatistics(
        *encoded_df.agg(F.count("*"), F.sum("n_tokens")).first(), doc_frequencies
    )


def _measure_remaining(unused: DataFrame) -> tuple[int, int, int]:
    """Return the document count, remaining token count and required shard capacity."""
    load = F.sum(F.greatest("n_tokens", F.lit(_MIN_DOCUMENT_LOAD)))
    num_docs, num_tokens, load = unused.agg(
        F.count("*"), F.expr("sum(n_tokens - start)"), load
    ).head()
    return num_docs, num_tokens or 0, load or 0


def _select_seeds(unused: DataFrame, index_df: DataFrame, count: int) -> pa.Table:
    """Return the ``number``, ``query`` and ``turn`` (claim order) of the next seeds.

    Split documents come first, then the longest. A pass has at most
    ``_MATCHES_PER_PASS / _INITIAL_SEARCH_DEPTH`` seeds regardless of corpus size, so their queries
    are fetched with a broadcast join.
    """
    keys_df = unused.selectExpr(
        "start = 0 AS is_uncut", "start - n_tokens AS minus_left", "number"
    )
    selected_df = F.broadcast(keys_df.orderBy(keys_df.columns).limit(count))
    seed_queries = (
        index_df.select("number", "query").join(selected_df, "number").toArrow()
    )
    seeds = seed_queries.sort_by(
        [(key, "ascending") for key in keys_df.columns]
    ).select(["number", "query"])
    return seeds.append_column("turn", pa.array(np.arange(len(seeds))))


def _to_placements(
    pieces: list[Piece], unused: pa.Table, first_sequence: int
) -> pa.Table:
    """Convert pieces relative to the rows of ``unused`` into placements in the full documents."""
    row_indices, start, length, sequence, offset = (
        np.array(pieces, np.int64).reshape(-1, 5).T
    )
    document, base_start = (
        unused[name].to_numpy()[row_indices] for name in ("document", "start")
    )
    return pa.table(
        [document, base_start + start, length, first_sequence + sequence, offset],
        [*Piece._fields],
    )


def _filter_unused(batches: Batches, used_up: np.ndarray) -> Batches:
    """Keep the rows whose ``number`` is not set in the ``used_up`` bitmap."""
    for batch in in_portions(batches, "terms"):
        doc_numbers = batch["number"].to_numpy()
        yield batch.filter(used_up[doc_numbers >> 3] >> (doc_numbers & 7) & 1 == 0)


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    """Combine batches into tables, flushing at the document count or weight size threshold."""
    buffer, num_docs, weight_bytes = [], 0, 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_docs = num_docs + len(batch)
        weight_bytes = weight_bytes + batch["weights"].nbytes
        if num_docs >= _DOCUMENT_BATCH_SIZE or weight_bytes >= _WEIGHT_BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_docs, weight_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _remove_claimed(unused: DataFrame, claims_df: DataFrame) -> DataFrame:
    end_offsets_df = claims_df.groupBy("document").agg(
        F.expr("max(start + length) AS reached")
    )
    joined_df = unused.join(end_offsets_df.hint("shuffle_hash"), "document", "left")
    updated_df = joined_df.withColumn("start", F.coalesce("reached", "start")).drop(
        "reached"
    )
    return updated_df.filter("start < n_tokens")
