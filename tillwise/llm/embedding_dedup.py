"""Find near-duplicate embeddings with a product-quantised index and exact cosine verification.

Each distinct vector belongs to one inverted list and probes all lists within the search margin.
Lists are split into tiles, and members are shuffled to them as quantised codes. Full vectors are
joined in only for candidates that pass the approximate distance filter. Each tile emits a link
count and one spanning tree edge per vector, never the individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    label_components,
)
from tillwise.llm.components import connected_components, with_component
from tillwise.llm.frames import (
    Columns,
    assign_tiles,
    map_batches,
    map_groups,
    numpy_columns,
    aggregate_for_skew_join,
    with_surrogate_key,
    sample_by_hash,
    split_groups,
    materialize_to_scratch,
)
from tillwise.llm.quantiser import Quantiser

# Queries are shuffled as float16; this bounds the resulting rounding error for a unit vector.
_ROUNDING_TOLERANCE = 1e-3
_POINTS_PER_LIST = 8
_MATRIX_CELLS = 1 << 21
_TILE_ASSIGNMENT_COLUMNS = ("tile", "place", "asks")


@dataclass(frozen=True)
class EmbeddingIndexSettings:
    """Similarity threshold and index parameters for embedding deduplication.

    The index is trained on at most ``sample_values`` scalar values, taken from the vectors with the
    smallest seeded hashes, and then populated with all vectors. The number of inverted lists is
    the square root of the vector count, capped by what the sample size supports.

    A neighbour lies across a cell boundary only if its offset along the boundary's normal is large
    enough. Lists are probed within ``probe_deviations`` standard deviations of that offset for a
    neighbour at the threshold in a random direction. Set it to infinity to guarantee full recall.
    """

    min_cosine: float = 0.98
    subspace_width: int = 8
    probe_deviations: float = 4.5
    sample_values: int = 2_000_000
    tile_vectors: int = 512
    seed: int = 0

    @property
    def radius(self) -> float:
        """The Euclidean distance between two unit vectors at the cosine threshold."""
        return math.sqrt(max(2 - 2 * self.min_cosine, 0))


def find_embedding_duplicates(
    embeddings: DataFrame, settings: EmbeddingIndexSettings = EmbeddingIndexSettings()
) -> DataFrame:
    """Return each input ``row`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they have the same non-null ``label`` and their ``embedding`` vectors
    have the same dimension and a double-precision cosine similarity at or above the threshold. Each
    connected component is identified by its smallest ``vec_id``, and exactly one of its rows is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Identical rows are treated like any other duplicates, and rows with a null id sort last.
    """
    keyed_df = with_surrogate_key(embeddings, "vec_id", "embedding")
    vectors_df = keyed_df.select(
        "place",
        "row.label",
        F.col("row.embedding").cast("array<double>").alias("vector"),
    ).where(
        """label IS NOT NULL AND exists(vector, x -> x != 0)
           AND forall(vector, x -> abs(x) < double('inf'))"""
    )
    digest = F.unhex(F.md5(F.to_json(F.struct("label", "vector"))))
    vectors_df = materialize_to_scratch(vectors_df.withColumn("digest", digest))
    distinct_df = materialize_to_scratch(
        vectors_df.groupBy("digest").agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
        )
    )
    matches_df = _search_neighbours(distinct_df, settings)
    link_counts_df = aggregate_for_skew_join(matches_df, "place", links=F.sum("links"))
    components_df = connected_components(
        matches_df.selectExpr("place AS left", "root AS right")
    )
    component_ids_df = keyed_df.select(
        F.col("place").alias("component"), F.col("row.vec_id").alias("name")
    )
    clusters_df = with_component(
        distinct_df.join(link_counts_df, "place", "left"), components_df
    )
    clusters_df = clusters_df.join(component_ids_df, "component").selectExpr(
        "digest", "component", "name", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    membership_df = vectors_df.select("place", "digest").join(clusters_df, "digest")
    return keyed_df.join(membership_df, "place", "left").select(
        "row",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("name", "row.vec_id").alias("component_id"),
        (F.coalesce("component", "place") == F.col("place")).alias("kept"),
    )


def _search_neighbours(
    distinct_df: DataFrame, settings: EmbeddingIndexSettings
) -> DataFrame:
    """Return ``(place, links, root)`` for each distinct vector and tile where it has a neighbour."""
    schema = "place long, links long, root long"
    num_vectors = distinct_df.count()
    if not num_vectors:
        return distinct_df.sparkSession.createDataFrame([], schema)
    quantiser = _fit_quantiser(distinct_df, num_vectors, settings)
    blocking_key = F.xxhash64("label", F.size("vector")).alias("comparable")
    index_df = map_batches(
        distinct_df.select("place", "copies", "vector", blocking_key),
        partial(_index_vectors, quantiser, settings),
        """place long, copies long, comparable long, unit binary, query binary,
           home int, codes binary, error double, probes array<int>""",
    )
    index_df = materialize_to_scratch(index_df)
    members_df = index_df.selectExpr(
        "place", "comparable", "false AS asks", "home AS list"
    )
    queries_df = index_df.selectExpr("place", "comparable", "true", "explode(probes)")
    list_entries_df = members_df.union(queries_df).withColumn(
        "key", F.xxhash64("comparable", "list")
    )
    grid_sizes_df = aggregate_for_skew_join(
        list_entries_df,
        "key",
        down=F.ceil(F.count_if("asks") / settings.tile_vectors),
        across=F.ceil(F.count_if(~F.col("asks")) / settings.tile_vectors),
    ).where("across > 0")
    tiled_df = assign_tiles(list_entries_df.join(grid_sizes_df, "key")).join(
        index_df.hint("merge"), "place"
    )
    encoded_df = tiled_df.selectExpr(
        *_TILE_ASSIGNMENT_COLUMNS, "list", "error", "IF(asks, query, codes) AS coded"
    )
    candidates_df = map_groups(
        encoded_df,
        "tile",
        partial(_filter_candidates, quantiser, settings),
        "tile long, place long, asks boolean",
    )
    full_vectors_df = candidates_df.join(
        index_df.select("place", "copies", "unit").hint("merge"), "place"
    )
    return materialize_to_scratch(
        map_groups(full_vectors_df, "tile", partial(_rerank, settings), schema)
    )


def _fit_quantiser(
    distinct_df: DataFrame, num_vectors: int, settings: EmbeddingIndexSettings
) -> Quantiser:
    dim_counts_df = distinct_df.groupBy(F.size("vector").alias("width")).count()
    dim = dim_counts_df.orderBy(F.desc("count"), "width").first()["width"]
    modal_dim_df = distinct_df.where(F.size("vector") == dim)
    sample_df = sample_by_hash(
        modal_dim_df, "digest", max(settings.sample_values // dim, 1), settings.seed
    )
    sample = sample_df.select("place", "vector").toArrow()
    points = _resize_vectors(
        _normalise_vectors(sample.sort_by("place")["vector"].combine_chunks()), dim
    )
    num_lists = max(min(math.isqrt(num_vectors), len(points) // _POINTS_PER_LIST), 1)
    return Quantiser.fit(
        points, num_lists, math.ceil(dim / settings.subspace_width), settings.seed
    )


def _index_vectors(
    quantiser: Quantiser, settings: EmbeddingIndexSettings, batch: pa.RecordBatch
) -> Iterator[Columns]:
    num_lists, dim = quantiser.centroids.shape
    margin = (
        settings.radius * min(settings.probe_deviations / math.sqrt(dim), 1)
        + _ROUNDING_TOLERANCE
    )
    for chunk in chunk_slices(np.full(len(batch), num_lists + dim), _MATRIX_CELLS):
        unit_vectors = _normalise_vectors(batch["vector"][chunk])
        points = _resize_vectors(unit_vectors, dim)
        list_ids, codes, errors = quantiser.encode(points)
        probe_mask = quantiser.probes(points, margin)
        yield {
            name: batch[name][chunk] for name in ("place", "copies", "comparable")
        } | {
            "unit": unit_vectors.to_binary(),
            "query": Ragged.from_matrix(points.astype(np.float16)).to_binary(),
            "home": list_ids,
            "codes": Ragged.from_matrix(codes).to_binary(),
            "error": errors,
            "probes": pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)), probe_mask.nonzero()[1]
            ),
        }


def _filter_candidates(
    quantiser: Quantiser, settings: EmbeddingIndexSettings, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Filter tile assignments by approximate distance. A pair's smaller ``place`` is its query."""
    row_keys, list_ids, errors, is_query = numpy_columns(
        batch, "place", "list", "error", "asks"
    )
    encoded = Ragged.from_binary(batch["coded"])
    is_candidate = np.zeros(len(batch), bool)
    for tile_rows in split_groups(batch["tile"]):
        queries = tile_rows[is_query[tile_rows]]
        members = tile_rows[~is_query[tile_rows]]
        if len(queries) and len(members):
            points = encoded.matrix(queries).view(np.float16)
            estimates = quantiser.distances(
                points, list_ids[tile_rows[0]], encoded.matrix(members)
            )
            # By the triangle inequality, a member's quantisation error bounds the estimation error.
            in_range = (
                estimates <= settings.radius + errors[members] + _ROUNDING_TOLERANCE
            )
            in_range &= row_keys[queries, None] < row_keys[members]
            is_candidate[queries], is_candidate[members] = in_range.any(
                axis=1
            ), in_range.any(axis=0)
    yield {name: batch[name].filter(is_candidate) for name in _TILE_ASSIGNMENT_COLUMNS}


def _rerank(
    settings: EmbeddingIndexSettings, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Compute per-tile link counts (including duplicates) and component roots by exact cosine."""
    row_keys, copies, is_query = numpy_columns(batch, "place", "copies", "asks")
    unit_vectors = Ragged.from_binary(batch["unit"], np.float64)
    link_counts = np.zeros(len(batch), np.int64)
    roots = row_keys.copy()
    for tile_rows in split_groups(batch["tile"]):
        queries = tile_rows[is_query[tile_rows]]
        members = tile_rows[~is_query[tile_rows]]
        adjacency = (
            unit_vectors.matrix(queries) @ unit_vectors.matrix(members).T
            >= settings.min_cosine
        )
        adjacency &= row_keys[queries, None] < row_keys[members]
        link_counts[queries], link_counts[members] = (
            adjacency @ copies[members],
            copies[queries] @ adjacency,
        )
        left, right = adjacency.nonzero()
        root_idx = label_components(
            len(tile_rows), queries[left] - tile_rows[0], members[right] - tile_rows[0]
        )
        roots[tile_rows] = row_keys[tile_rows[root_idx]]
    yield {
        "place": row_keys[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "root": roots[link_counts > 0],
    }


def _normalise_vectors(vectors: pa.ListArray) -> Ragged:
    """L2-normalise non-zero vectors, rescaling first to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(lengths)
    norms = np.sqrt(np.add.reduceat(np.square(values), offsets[:-1]))
    return Ragged(values / norms.repeat(lengths), offsets)


def _resize_vectors(unit_vectors: Ragged, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to the index dimension. Pairwise distances never increase."""
    points = np.zeros((len(unit_vectors.lengths), dim))
    columns = concat_ranges(0, unit_vectors.lengths)
    in_bounds = columns < dim
    points[unit_vectors.owners[in_bounds], columns[in_bounds]] = unit_vectors.values[
        in_bounds
    ]
    return points
