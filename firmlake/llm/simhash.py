"""Near-duplicate detection with SimHash and multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one of their segments. Each
segment therefore keys a lookup table, each fingerprint probes a small Hamming ball around its own
segment value, and candidates are verified on all 64 bits. There are no false negatives (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).

Each table is sharded by the leading bits of its segment. Spark replicates a fingerprint to the
shards its ball overlaps. The rest of the ball is enumerated locally, so it is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from firmlake.llm.corpus import select_document_texts, filter_documents
from firmlake.llm.links import UnionFind, KeyIndex, search_in_tiles, with_components
from firmlake.llm.workers import Batches, map_texts
from firmlake.operators.skew import salted_join
from firmlake.sources.scratch import materialize

HASH_SEED = 42
SEGMENTS = 2
TILE_ROWS = 200_000
_SHINGLE_BATCH_SIZE = 2**15
_MIN_SHARD_BITS = 3


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int = SEGMENTS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, 64-bit ``fingerprint``, ``component_id``, ``kept``.
    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. A
    component's id is its smallest ``doc_id``, and that document is kept. Texts without words have
    fingerprint zero and are matched like any other. Duplicate rows get identical results.

    ``segments`` (2, 4 or 8) and ``tile_rows`` only affect performance. Fewer segments mean a larger
    search radius but fewer false-positive candidates, which suits large corpora.
    """
    return _flag_near_duplicates(
        docs, shingle_words, max_distance, segments, tile_rows
    ).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the unmodified documents that :func:`find_near_duplicates` marks as kept.

    Duplicate rows are returned once. Different texts that share an id are filtered independently.
    """
    flagged = _flag_near_duplicates(
        docs, shingle_words, max_distance, SEGMENTS, TILE_ROWS
    )
    return filter_documents(docs, flagged.filter("kept"))


def _flag_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segments: int,
    tile_rows: int,
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0 or segments not in (2, 4, 8):
        raise ValueError(
            "need shingle_words >= 1, max_distance >= 0 and 2, 4 or 8 segments"
        )
    hash_batch = partial(_fingerprint_chunk, shingle_words=shingle_words)
    schema = "doc_id long, fingerprint long, text_hash long"
    fingerprints = materialize(
        map_texts(select_document_texts(docs), hash_batch, schema)
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    shard_bits = max(_MIN_SHARD_BITS, (nodes.count() // tile_rows).bit_length())
    index = _MultiIndex(max_distance, segments, min(shard_bits, 64 // segments))
    entries = index.entries(nodes)
    edges = search_in_tiles(entries, index.search, "node long, root long", tile_rows)
    return salted_join(
        fingerprints, with_components(nodes, edges), "fingerprint"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "component_id",
        "doc_id = component_id AS kept",
        "text_hash",
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Only A-Z is lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words produces a single shorter shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def _fingerprint_chunk(
    ids: np.ndarray, texts: list[bytes], shingle_words: int
) -> Batches:
    fingerprints = np.array(
        [fingerprint(text, shingle_words) for text in texts], np.uint64
    )
    hashes = np.array([xxh64_intdigest(text, HASH_SEED) for text in texts], np.uint64)
    yield pa.record_batch(
        {
            "doc_id": ids,
            "fingerprint": fingerprints.view(np.int64),
            "text_hash": hashes.view(np.int64),
        }
    )


def _iter_bit_masks(width: int, n_set: int) -> Iterator[int]:
    """Yield every ``width``-bit mask with exactly ``n_set`` bits set."""
    return (
        sum(1 << bit for bit in positions)
        for positions in combinations(range(width), n_set)
    )


@dataclass(frozen=True)
class _MultiIndex:
    max_distance: int
    segments: int
    shard_bits: int

    @property
    def _key_bits(self) -> int:
        """Number of segment bits used as the lookup key within a shard."""
        return 64 // self.segments - self.shard_bits

    def _lowest_bit(self, segment: int) -> int:
        return segment * 64 // self.segments

    def _radius(self, segment: int) -> int:
        """Return the Hamming search radius for a segment.

        Exceeding the radius in every segment requires at least ``max_distance + 1`` differing bits.
        """
        return (self.max_distance - segment) // self.segments

    def entries(self, nodes: DataFrame) -> DataFrame:
        """Emit an index row (``resident``) per segment, and probe rows for shards within radius.

        A cross-shard pair only needs to be found from one side, so probes are only sent to shards
        with an equal or higher id.
        """
        structs = []
        for segment in range(min(self.segments, self.max_distance + 1)):
            shift = self._lowest_bit(segment) + self._key_bits
            prefix = f"shiftright(fingerprint, {shift}) & {2**self.shard_bits - 1}"
            shard = f"({segment << self.shard_bits} + ({prefix}))"
            structs.append(f"struct({shard} AS home, 0L AS flip, true AS resident)")
            for distance in range(self._radius(segment) + 1):
                for mask in _iter_bit_masks(self.shard_bits, distance):
                    structs.append(
                        f"struct({shard} AS home, {mask}L AS flip, false AS resident)"
                    )
        exploded = nodes.selectExpr(
            "node", "fingerprint", f"inline(array({', '.join(structs)}))"
        )
        return exploded.filter("(home ^ flip) >= home").selectExpr(
            "home ^ flip AS shard",
            "resident",
            "node",
            "fingerprint",
            "bit_count(flip) AS spent",
        )

    def search(self, shard: int, index_rows: pa.Table, probes: pa.Table) -> pa.Table:
        """Search each probe's remaining radius and union the matches within ``max_distance``."""
        segment = shard >> self.shard_bits
        rows = pa.concat_tables([index_rows, probes])
        hashes = rows["fingerprint"].to_numpy().view(np.uint64)
        shard_distance = rows["spent"].to_numpy()
        keys = (hashes >> self._lowest_bit(segment)) & (2**self._key_bits - 1)
        nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)

        key_index = KeyIndex(keys[: len(index_rows)])
        union_find = UnionFind(len(nodes))
        probe_rows = len(index_rows) + np.argsort(keys[len(index_rows) :])
        for distance in range(self._radius(segment) + 1):
            probe_rows = probe_rows[
                shard_distance[probe_rows] + distance <= self._radius(segment)
            ]
            probe_keys = keys[probe_rows]
            for mask in _iter_bit_masks(self._key_bits, distance):
                for position, match in key_index.matches(probe_keys ^ mask):
                    probe = probe_rows[position]
                    is_near = (
                        np.bitwise_count(hashes[probe] ^ hashes[match])
                        <= self.max_distance
                    )
                    union_find.link(
                        node_indices[probe[is_near]], node_indices[match[is_near]]
                    )
        non_root = union_find.roots != np.arange(len(nodes))
        return pa.table(
            {"node": nodes[non_root], "root": nodes[union_find.roots[non_root]]}
        )
