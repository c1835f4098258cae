import math

import numpy as np
import pytest

from firmlake.llm import bm25, packing
from firmlake.llm.bm25 import (
    BestMatches,
    Bm25Index,
    CorpusStatistics,
    extract_doc_numbers,
    count_terms,
)
from firmlake.llm.packing import claim_neighbours, pack_by_retrieval
from firmlake.llm.queries import read_corpus_table, training_pieces
from firmlake.llm.tokenizing import Tokens
from firmlake.llm.workers import map_batches
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_texts,
    prose,
    read_sample_table,
    with_clashing_columns_and_null_row,
)
from tests.support.compare import assert_rows, shuffled_columns


def assert_whole_and_gapless(pieces, texts, plain_ids, window):
    """Assert that all documents are packed in full without gaps and return the mean fill ratio."""
    assert set(pieces.doc_id) == set(texts)
    for doc_id, doc_pieces in pieces.sort_values("start").groupby("doc_id"):
        ids = [*plain_ids(texts[doc_id]), 2]
        assert np.frombuffer(b"".join(doc_pieces.ids), "<u4").tolist() == ids
        assert list(doc_pieces.start) == list(
            doc_pieces.length.cumsum() - doc_pieces.length
        )
        assert set(doc_pieces.doc_tokens) == {len(ids)} and doc_pieces.length.min() > 0
    sorted_pieces = pieces.sort_values("offset")
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (sorted_pieces.offset + sorted_pieces.length == end_offsets).all()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= window
    return sequence_lengths.mean() / window


def neighbour_recall(pieces, tokens):
    """Return the fraction of neighbours in their seed's top k among documents with unpacked tokens.

    Each piece's ``doc_id`` must be the index of its document in ``tokens``.
    """
    doc_frequencies = np.bincount(count_terms(tokens)[1])
    index = Bm25Index(
        tokens, CorpusStatistics(len(tokens.lengths), len(tokens.ids), doc_frequencies)
    )
    remaining, hits = tokens.lengths.copy(), []
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        seed, *neighbours = sequence.doc_id
        if neighbours:
            scores = index.scores_like(seed, 32)
            candidate_scores = scores[
                (remaining > 0) & (np.arange(len(remaining)) != seed)
            ]
            hits.extend(
                scores[neighbours]
                >= np.sort(candidate_scores)[-len(neighbours)] * (1 - 1e-6)
            )
        remaining[sequence.doc_id] -= sequence.length.to_numpy()
    return np.mean(hits)


def random_index(num_docs, copies=0, languages=1):
    """Index random documents with Zipf-distributed terms. The first ``copies`` are identical."""
    rng = np.random.default_rng(5)
    texts = [rng.zipf(1.1, size) % 3000 for size in rng.integers(1, 400, num_docs)]
    texts = [ids + 3000 * (i % languages) for i, ids in enumerate(texts)]
    texts[:copies] = [texts[0]] * copies
    tokens = Tokens(
        np.concatenate(texts).astype(np.uint16), np.array([*map(len, texts)])
    )
    corpus_stats = CorpusStatistics(
        num_docs, len(tokens.ids), np.bincount(count_terms(tokens)[1])
    )
    return Bm25Index(tokens, corpus_stats), corpus_stats


def search_and_compare(index, corpus_stats, query_terms, depth, documents, parts=23):
    """Return, per query, whether one shard reports a complete ranking and matches brute force."""
    terms, weights, counts = index.weighted_terms()
    term_doc_numbers = np.arange(len(counts)).repeat(counts)
    queries = [index.query_of(seed, query_terms) for seed in range(0, len(counts), 20)]
    query_tokens = Tokens(np.concatenate(queries), np.array([*map(len, queries)]))
    best_matches = BestMatches(query_tokens, depth, corpus_stats, documents)
    for doc_numbers in np.array_split(np.arange(len(counts)), parts):
        in_batch = np.isin(term_doc_numbers, doc_numbers)
        best_matches.add(
            doc_numbers, Tokens(terms[in_batch], counts[doc_numbers]), weights[in_batch]
        )

    matrix = np.zeros((terms.max() + 1, len(counts)), np.float32)
    matrix[terms, term_doc_numbers] = weights
    complete, correct = [], []
    for query_ids, cutoffs, sizes, matches in best_matches.found():
        for query_id, cutoff, query_matches in zip(
            query_ids, cutoffs, np.split(matches, np.cumsum(sizes))
        ):
            ranking = np.sort(query_matches)[:depth]
            expected = np.argsort(-sum(matrix[queries[query_id]]), kind="stable")[
                :depth
            ]
            complete.append(len(ranking) == depth and ranking[-1] <= cutoff)
            correct.append(np.array_equal(extract_doc_numbers(ranking), expected))
    return complete, correct


def test_scores_match_bm25_formula():
    texts = [
        np.array(ids, np.uint16) for ids in ([1, 1, 2], [1, 3, 3, 3, 4], [5], [2, 1])
    ]
    doc_frequencies = np.array([0, 3, 2, 1, 1, 1])
    tokens = Tokens(np.concatenate(texts), np.array([len(ids) for ids in texts]))
    scores = Bm25Index(tokens, CorpusStatistics(4, 11, doc_frequencies)).scores_like(
        0, query_terms=9
    )

    def bm25_weight(term, ids):
        tf = np.count_nonzero(ids == term)
        idf = math.log(5 / (doc_frequencies[term] + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(ids) / 2.75))

    assert scores == pytest.approx(
        [bm25_weight(1, ids) + bm25_weight(2, ids) for ids in texts]
    )


def test_batched_queries_match_per_document_queries():
    index, _ = random_index(300)
    queries = index.queries(32)
    expected = [index.query_of(row, 32) for row in range(300)]
    assert queries.lengths.tolist() == [*map(len, expected)]
    assert np.array_equal(queries.ids, np.concatenate(expected))


def test_top_k_search_prunes_most_pairs(monkeypatch):
    pair_counts = []
    original_scores = bm25._Block.scores

    def counting_scores(block, terms, query, document):
        pair_counts.append(len(query))
        return original_scores(block, terms, query, document)

    monkeypatch.setattr(bm25._Block, "scores", counting_scores)
    complete, correct = search_and_compare(
        *random_index(6000), 32, depth=20, documents=6000
    )
    assert all(complete) and all(correct)
    assert sum(pair_counts) < len(correct) * 6000 / 10


def test_top_k_search_scores_few_pairs_including_full_tiles(monkeypatch):
    pair_counts = []
    original_inverted = bm25._inverted

    def counting_inverted(scores):
        pair_counts.append(scores.size)
        return original_inverted(scores)

    monkeypatch.setattr(bm25, "_inverted", counting_inverted)
    complete, correct = search_and_compare(
        *random_index(6000), 32, depth=20, documents=6000
    )
    assert all(complete) and all(correct)
    assert sum(pair_counts) < len(correct) * 6000 / 10


def test_queries_skip_documents_in_other_languages(monkeypatch):
    comparison_counts = []
    original_add_rows = bm25._add_rows

    def counting_add_rows(matrix, rows, total, buffer):
        comparison_counts.append(len(rows) * total.size)
        original_add_rows(matrix, rows, total, buffer)

    monkeypatch.setattr(bm25, "_add_rows", counting_add_rows)
    index, corpus_stats = random_index(6000, languages=3)
    complete, correct = search_and_compare(
        index, corpus_stats, 32, depth=20, documents=6000, parts=1
    )
    assert all(complete) and all(correct)
    assert sum(comparison_counts) < 0.7 * 32 * len(correct) * 6000


@pytest.mark.parametrize("query_terms", [1, 32])
@pytest.mark.parametrize("lookup_cost", [1, 8, 1000])
@pytest.mark.parametrize("depth", [3, 700])
def test_tie_breaking_is_consistent_across_scoring_strategies(
    monkeypatch, query_terms, lookup_cost, depth
):
    monkeypatch.setattr(bm25, "_LOOKUP_COST", lookup_cost)
    for limit in (
        "_QUERIES_PER_GROUP",
        "_CROWD_PAIRS",
        "_WAITING_PAIRS",
        "_PAIRS_AT_ONCE",
    ):
        monkeypatch.setattr(bm25, limit, 37)
    index, corpus_stats = random_index(2000, copies=600)
    complete, correct = search_and_compare(
        index, corpus_stats, query_terms, depth, None, parts=2
    )
    assert all(complete) and all(correct)


@pytest.mark.parametrize("query_terms", [1, 32, 300])
def test_shard_reports_incomplete_ranking_when_match_quota_is_too_small(query_terms):
    index, corpus_stats = random_index(2000, copies=90)
    complete, correct = search_and_compare(
        index, corpus_stats, query_terms, depth=64, documents=2000
    )
    assert complete == correct and any(correct) and not all(correct)
    complete, correct = search_and_compare(
        index, corpus_stats, query_terms, depth=64, documents=None
    )
    assert all(complete) and all(correct)


def test_packs_entire_corpus_with_minimal_padding(spark, sample_corpus, plain_ids):
    texts = read_sample_table(sample_corpus).set_index("doc_id").text.to_dict()
    pieces = (
        training_pieces(read_corpus_table(spark, sample_corpus)).toArrow().to_pandas()
    )
    assert assert_whole_and_gapless(pieces, texts, plain_ids, 4096) > 0.99


def test_related_documents_share_sequences(spark, vocabulary):
    languages = list(SYLLABLES)
    docs = documents(spark, {n: prose(n, 20, languages[n % 3]) for n in range(240)})
    pieces = pack_by_retrieval(docs, vocabulary, 2, window=512).toArrow().to_pandas()
    language_counts = (pieces.doc_id % 3).groupby(pieces.sequence_id).nunique()
    assert len(language_counts) > 20 and (language_counts > 1).sum() <= 2


def test_seeds_get_top_neighbours_across_shards(
    spark, vocabulary, plain_ids, monkeypatch
):
    # Keep rankings much shorter than the corpus to force multiple passes.
    monkeypatch.setattr("firmlake.llm.packing._MATCHES_PER_PASS", 2**13)
    texts = {n: prose(n % 200, 20) + " " + prose(1000 + n, 3) for n in range(600)}
    docs = documents(spark, texts)
    packed = pack_by_retrieval(docs, vocabulary, 2, window=256, shard_windows=16)
    pieces = packed.toArrow().to_pandas()
    ids = [np.array([*plain_ids(text), 2], np.uint16) for text in texts.values()]
    assert (
        neighbour_recall(
            pieces, Tokens(np.concatenate(ids), np.array([*map(len, ids)]))
        )
        == 1
    )
    assert_whole_and_gapless(pieces, texts, plain_ids, 256)
    assert (pieces.groupby("sequence_id").length.sum() < 256).sum() <= 1


def test_shards_emit_only_partial_rankings(
    spark, vocabulary, monkeypatch, as_on_a_cluster
):
    matches_per_seed = []

    def counting_map_batches(df, func, schema):
        mapped_df = map_batches(df, func, schema)
        if "matches" in mapped_df.columns:
            mean_df = mapped_df.selectExpr(
                "sum(size(matches)) / count(DISTINCT number)"
            )
            matches_per_seed.append(mean_df.first()[0])
        return mapped_df

    monkeypatch.setattr("firmlake.llm.packing.map_batches", counting_map_batches)
    docs = documents(spark, {n: prose(n, 20) for n in range(300)})
    pack_by_retrieval(docs, vocabulary, 2, window=256, shard_windows=16)
    assert max(matches_per_seed) <= 300


def test_retries_seed_queries_when_shards_return_too_few_matches(
    spark, vocabulary, monkeypatch
):
    class LowQuotaBestMatches(BestMatches):
        def _share(self):
            return self._depth if self._documents is None else 3

    docs = documents(spark, {n: prose(n, 20) for n in range(300)})
    expected = pack_by_retrieval(
        docs, vocabulary, 2, window=256, shard_windows=16
    ).toArrow()
    monkeypatch.setattr("firmlake.llm.packing.BestMatches", LowQuotaBestMatches)
    assert_rows(
        pack_by_retrieval(docs, vocabulary, 2, window=256, shard_windows=16), expected
    )


def test_rankings_are_not_collected_to_driver(spark, vocabulary, monkeypatch):
    docs = documents(spark, {n: prose(n, 20) for n in range(600)})
    collected = []
    original_to_arrow = type(docs).toArrow

    def recording_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(docs), "toArrow", recording_to_arrow)
    pack_by_retrieval(docs, vocabulary, 2, window=256, shard_windows=16)
    assert sum(arrow_table.nbytes for arrow_table in collected) < 100 * 600


def test_weights_queries_and_merged_rankings_are_not_shuffled(
    spark, vocabulary, monkeypatch
):
    shuffles = []
    original_materialize = packing.materialize_and_release

    def recording_materialize(df, *args, **kwargs):
        shuffles.extend(shuffled_columns(df))
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(packing, "materialize_and_release", recording_materialize)
    docs = documents(spark, {n: prose(n, 20) for n in range(300)})
    pack_by_retrieval(docs, vocabulary, 2, window=256, shard_windows=16)
    assert shuffles and not any({"weights", "query"} & columns for columns in shuffles)
    assert all("cutoff" in columns for columns in shuffles if "matches" in columns)


def test_null_texts_and_duplicate_ids_across_shards(spark, vocabulary, plain_ids):
    rows = [(n % 40, prose(n % 80, 20)) for n in range(120)] + [
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs = documents(spark, [*rows, (None, prose(0))])
    pieces = pack_by_retrieval(docs, vocabulary, 2, window=256, shard_windows=8)
    token_counts = [(doc_id, len(plain_ids(text)) + 1) for doc_id, text in rows]
    assert_rows(pieces.where("start = 0").select("doc_id", "doc_tokens"), token_counts)
    assert_rows(
        pieces.groupBy().sum("length"), [(sum(count for _, count in token_counts),)]
    )


def test_seed_with_exhausted_ranking_stalls_instead_of_underfilling():
    lengths = np.array([2, 2, 2])
    seeds = np.array([0, 1])
    rankings = np.array([[0, 2], [1, 2]])
    pieces, stalled = claim_neighbours(lengths, seeds, rankings, 4, whole=False)
    assert (pieces, stalled) == ([(0, 0, 2, 0, 0), (2, 0, 2, 0, 2)], 1)


def test_edge_case_rows_and_many_duplicates_across_shards(spark, vocabulary, plain_ids):
    texts = edge_case_texts() | dict.fromkeys(range(100, 400), prose(7))
    docs = with_clashing_columns_and_null_row(documents(spark, texts))
    packed = pack_by_retrieval(
        docs, vocabulary, 2, window=256, shard_windows=20
    ).toArrow()
    pieces = packed.to_pandas()
    assert assert_whole_and_gapless(pieces, texts, plain_ids, 256) > 0.95
    duplicates = pieces[pieces.doc_id.between(100, 399) & (pieces.start == 0)]
    assert (duplicates.sequence_id // 2**32).value_counts().max() < 75
    repacked = pack_by_retrieval(
        docs.repartition(3), vocabulary, 2, window=256, shard_windows=20
    )
    assert_rows(repacked, packed)


def test_duplicate_rows_are_packed_separately(spark, vocabulary):
    pieces = pack_by_retrieval(
        documents(spark, [(1, "a b")] * 2), vocabulary, 2, window=4
    )
    assert_rows(
        pieces.drop("ids"), [(1, 0, 3, 3, 0, 0), (1, 0, 1, 3, 0, 3), (1, 1, 2, 3, 1, 0)]
    )


def test_empty_corpus(spark, vocabulary):
    assert pack_by_retrieval(documents(spark, {}), vocabulary, 2).isEmpty()
