"""Near-duplicate detection using MinHash LSH (Broder, 1997) with exact Jaccard verification.

Only connected components are needed, so the pairs within a bucket are never enumerated. Members
are first compared with the bucket's most central member (the pivot), which resolves a duplicate
group of any size in linear time. Oversized buckets that only share boilerplate are pruned using an
exact count of each member's shared shingles. Members still outside the bucket's main component are
then compared with all other members, tile by tile, so no candidate edge between two components is
missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays
from tillwise.llm.arrays import Ragged, mix
from tillwise.llm.components import connected_components, with_component
from tillwise.llm.frames import (
    Columns,
    assign_tiles,
    map_batches,
    map_groups,
    numpy_columns,
    aggregate_for_skew_join,
    with_surrogate_key,
    split_groups,
    materialize_to_scratch,
    total,
)
from tillwise.llm.recurrence import recurring
from tillwise.llm.texts import shingles, tokenize_on_whitespace, text_chunk_slices


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold, LSH banding and tiling parameters for near-duplicate detection.

    The default banding has a false negative rate of three in a million at similarity 0.8. Each
    side of a tile holds about ``tile_documents`` documents, or fewer if their total shingle count
    exceeds ``tile_shingles``. A bucket is oversized if the members outside its main component
    would fill more than ``crowd_tiles`` tile sides.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    tile_documents: int = 256
    tile_shingles: int = 500_000
    crowd_tiles: int = 8

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> float:
        """Matching min-hashes a candidate needs: 4.5 sigma below the mean at the threshold."""
        threshold = self.min_percent / 100
        return self.hashes * threshold - 4.5 * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingles of each text."""
        return shingles(
            tokenize_on_whitespace(texts).hashes, self.shingle_words
        ).distinct()

    def sign(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the size, 128-bit digest and MinHash signature of each non-empty shingle set."""
        multipliers = arrays.hash_multipliers(self.hashes, self.seed)
        for chunk in text_chunk_slices(batch["text"]):
            sets = self.sets(batch["text"][chunk])
            doc_keys = batch["place"][chunk].filter(sets.lengths > 0)
            sets = Ragged(sets.values, np.unique(sets.offsets))
            min_hashes = [
                np.minimum.reduceat(sets.values * m, sets.offsets[:-1])
                for m in multipliers
            ]
            digest_halves = [sets.sums(), Ragged(mix(sets.values), sets.offsets).sums()]
            signatures = mix(np.column_stack(min_hashes)).astype(np.uint16)
            yield {
                "place": doc_keys,
                "n_shingles": sets.lengths,
                "digest": Ragged.from_matrix(
                    np.column_stack(digest_halves)
                ).to_binary(),
                "signature": Ragged.from_matrix(signatures).to_binary(),
            }

    def band(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the LSH bucket ``key`` of each document in each band."""
        min_hashes = self._signatures(batch) * arrays.hash_multipliers(
            self.hashes, self.seed + 1
        )
        bucket_keys = (
            mix(min_hashes).reshape(-1, self.bands, self.band_rows).sum(axis=2)
        )
        doc_keys, shingle_counts = numpy_columns(batch, "place", "n_shingles")
        yield {
            "key": bucket_keys.ravel(),
            "band": np.tile(np.arange(self.bands), len(batch)),
            "place": doc_keys.repeat(self.bands),
            "n_shingles": shingle_counts.repeat(self.bands),
        }

    def postings(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield one posting per document and distinct shingle, with the shingle as ``key``."""
        for chunk in text_chunk_slices(batch["text"]):
            sets = self.sets(batch["text"][chunk])
            doc_keys, labels = numpy_columns(batch[chunk], "place", "component")
            row_idx = sets.owners
            yield {
                "key": sets.values,
                "place": doc_keys[row_idx],
                "component": labels[row_idx],
            }

    def screen(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the rows of each tile that form candidate pairs by signature, with their partners.

        Each pair is only emitted for the first band in which it collides.
        """
        signatures = self._signatures(batch)
        doc_keys, labels, bands, is_query = numpy_columns(
            batch, "place", "component", "band", "asks"
        )
        partners = [doc_keys[:0]] * len(batch)
        is_candidate = np.zeros(len(batch), bool)
        for tile_rows in split_groups(batch["tile"]):
            members = tile_rows[~is_query[tile_rows]]
            member_signatures = signatures[members]
            for query in tile_rows[is_query[tile_rows]]:
                is_equal = member_signatures == signatures[query]
                is_similar = is_equal.sum(axis=1) >= self.min_agreement
                is_similar &= labels[members] != labels[query]
                by_band = is_equal[is_similar].reshape(-1, self.bands, self.band_rows)
                matches = members[is_similar][
                    ~by_band[:, : bands[query]].all(axis=2).any(axis=1)
                ]
                partners[query], is_candidate[query], is_candidate[matches] = (
                    doc_keys[matches],
                    len(matches),
                    True,
                )
        candidates = batch.filter(is_candidate)
        yield {name: candidates[name] for name in ("tile", "place", "component")} | {
            "partners": [partners[row] for row in np.flatnonzero(is_candidate)]
        }

    def confirm(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield a spanning forest of the component edges verified by exact Jaccard similarity."""
        doc_keys, labels = numpy_columns(batch, "place", "component")
        nodes, labels = np.unique(labels, return_inverse=True)
        roots = np.arange(len(nodes))
        for tile_rows in split_groups(batch["tile"]):
            tile_rows = tile_rows[np.argsort(doc_keys[tile_rows])]
            sets = self.sets(batch["text"].take(tile_rows))
            sets = Ragged(
                pc.dictionary_encode(sets.values).indices.to_numpy(), sets.offsets
            )
            for query, partners in enumerate(
                batch["partners"].take(tile_rows).to_pylist()
            ):
                candidates = np.searchsorted(doc_keys[tile_rows], partners)
                root = roots[labels[tile_rows[query]]]
                candidates = candidates[roots[labels[tile_rows[candidates]]] != root]
                if len(candidates):
                    matches = tile_rows[
                        candidates[self._similar(sets, query, candidates)]
                    ]
                    roots[np.isin(roots, roots[labels[matches]])] = root
        is_merged = nodes[roots] != nodes
        yield {"left": nodes[is_merged], "right": nodes[roots][is_merged]}

    def _similar(self, sets: Ragged, query: int, others: np.ndarray) -> np.ndarray:
        in_query = np.zeros(len(sets.values), bool)
        in_query[sets.row(query)] = True
        other_sets = sets.take(others)
        overlap = Ragged(in_query[other_sets.values], other_sets.offsets).sums()
        return 100 * overlap >= self.min_percent * (
            len(sets.row(query)) + other_sets.lengths - overlap
        )

    def _signatures(self, batch: pa.RecordBatch) -> np.ndarray:
        return Ragged.from_binary(batch["signature"], np.uint16).values.reshape(
            -1, self.hashes
        )


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each input ``row`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Two documents are linked
    if the Jaccard similarity of their shingle sets meets the threshold. Each connected component
    is identified by its smallest ``doc_id``, and exactly one of its rows is kept.

    A text shorter than a shingle produces one shingle. A null or blank text produces none and
    forms a singleton component. Duplicate rows are treated like any other duplicate, and rows with
    a null id sort last. Shingles are compared by their 64-bit hashes.
    """
    rows = with_surrogate_key(documents, "doc_id", "text")
    texts = rows.select(
        "place", F.col("row.text").cast("string").cast("binary").alias("text")
    )
    schema = "place long, n_shingles long, digest binary, signature binary"
    signatures = materialize_to_scratch(map_batches(texts, settings.sign, schema))
    first_by_digest = aggregate_for_skew_join(
        signatures, "digest", first=F.min("place")
    )
    exact_groups = materialize_to_scratch(
        signatures.join(first_by_digest, "digest").select(
            "place", "n_shingles", "first"
        )
    )
    deduped = signatures.join(exact_groups.where("place = first"), "place", "left_semi")
    deduped = deduped.sortWithinPartitions("place")
    schema = "key long, band short, place long, n_shingles int"
    buckets = materialize_to_scratch(
        recurring(deduped, settings.band, schema, exact_groups.count() * settings.bands)
    )

    def find_components(seats: DataFrame) -> DataFrame:
        return connected_components(_links(seats, signatures, texts, settings))

    star_components = find_components(_assign_star_tiles(buckets, settings))
    merged_components = find_components(
        _assign_minority_tiles(
            with_component(buckets, star_components), texts, settings
        )
    )
    star_labels = with_component(
        exact_groups, star_components, "first"
    ).withColumnRenamed("component", "star")
    labels = with_component(star_labels, merged_components, "star")
    component_ids = rows.select(
        F.col("place").alias("component"), F.col("row.doc_id").alias("name")
    )
    labels = labels.join(component_ids, "component").select(
        "place", "n_shingles", "component", "name"
    )
    return rows.join(labels, "place", "left").select(
        "row",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("name", "row.doc_id").alias("component_id"),
        (F.coalesce("component", "place") == F.col("place")).alias("kept"),
    )


def _assign_star_tiles(buckets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Assign tiles that compare each bucket's pivot, its most connected member, with the rest."""
    sized_buckets = buckets.join(
        aggregate_for_skew_join(buckets, "key", size=F.count("*")), "key"
    )
    weighted = buckets.join(
        sized_buckets.groupBy("place").agg(F.sum("size").alias("mates")), "place"
    )
    pivots = aggregate_for_skew_join(
        weighted, "key", pivot=F.min(F.struct(-F.col("mates"), "place"))["place"]
    )
    neighbors = buckets.join(pivots, "key").where("place != pivot")
    neighbors = materialize_to_scratch(
        neighbors.selectExpr("pivot AS key", "place", "n_shingles").distinct()
    )
    tile_counts = aggregate_for_skew_join(
        neighbors, "key", across=F.ceil(_load(settings) / settings.tile_shingles)
    )
    queries = tile_counts.withColumns({"place": F.col("key"), "asks": F.lit(True)})
    members = (
        neighbors.drop("n_shingles")
        .join(tile_counts, "key")
        .withColumn("asks", F.lit(False))
    )
    initial_columns = {"component": F.col("place"), "band": F.lit(0), "down": F.lit(1)}
    return _tile_assignments(queries.unionByName(members).withColumns(initial_columns))


def _assign_minority_tiles(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign tiles that compare members outside a bucket's largest component with all members."""
    unresolved = _unresolved_bucket_members(members, settings)
    is_oversized = F.col("down") > settings.crowd_tiles
    oversized = unresolved.where(is_oversized).select(*members.columns)
    if not oversized.isEmpty():
        pruned = oversized.join(
            _filter_link_candidates(oversized, texts, settings), "place", "left_semi"
        )
        unresolved = unresolved.where(~is_oversized).unionByName(
            _unresolved_bucket_members(pruned, settings)
        )
    query_flags = F.expr(
        "explode(IF(component = main, array(false), array(false, true)))"
    )
    return _tile_assignments(unresolved.withColumn("asks", query_flags))


def _unresolved_bucket_members(
    members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return members of multi-component buckets, with the ``main`` component and tile grid size."""
    component_loads = members.groupBy("key", "component").agg(
        _load(settings).alias("load")
    )
    grids = aggregate_for_skew_join(
        component_loads,
        "key",
        main=F.max(F.struct("load", "component"))["component"],
        down=F.ceil((F.sum("load") - F.max("load")) / settings.tile_shingles),
        across=F.ceil(F.sum("load") / settings.tile_shingles),
    )
    return materialize_to_scratch(members.join(grids.where("down > 0"), "key"))


def _filter_link_candidates(
    oversized: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep oversized-bucket members sharing enough shingles with all other components combined."""
    members = oversized.select("place", "component", "n_shingles").distinct()
    member_texts = texts.join(members, "place").sortWithinPartitions("place")
    schema = "key long, place long, component long"
    expected_rows = total(members, F.col("n_shingles"))
    shared_postings = materialize_to_scratch(
        recurring(member_texts, settings.postings, schema, expected_rows)
    )
    shingle_flags = aggregate_for_skew_join(
        shared_postings, "key", is_foreign=F.min("component") < F.max("component")
    )
    overlap_counts = (
        shared_postings.join(shingle_flags.where("is_foreign"), "key")
        .groupBy("place")
        .count()
    )
    meets_threshold = f"100 * count >= {settings.min_percent}L * n_shingles"
    return members.join(overlap_counts, "place").where(meets_threshold)


def _load(settings: MinHashSettings) -> Column:
    """Sum a group's shingle counts, rounding short documents up to their share of a tile."""
    return F.sum(
        F.greatest(
            "n_shingles", F.lit(settings.tile_shingles // settings.tile_documents)
        )
    )


def _tile_assignments(rows: DataFrame) -> DataFrame:
    return assign_tiles(rows).select("tile", "place", "component", "band", "asks")


def _links(
    seats: DataFrame, signed: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return verified edges, joining full texts only to rows that pass the signature filter."""
    candidates = map_groups(
        seats.join(signed.select("place", "signature").hint("merge"), "place"),
        "tile",
        settings.screen,
        "tile long, place long, component long, partners array<long>",
    )
    with_texts = candidates.join(texts.hint("merge"), "place")
    return map_groups(with_texts, "tile", settings.confirm, "left long, right long")
