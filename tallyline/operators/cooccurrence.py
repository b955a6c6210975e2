"""Each item's most similar items by the baskets that they share, exactly, without rows for pairs.

This is a sparse matrix product, done row by row (Gustavson 1978). Items are dealt to tiles. A tile
is sent each basket that holds one of its items, once and as an array. It counts every item's
partners in NumPy and lets only the best of them out. An item that is in too many baskets for one
tile is counted in several, and its counts are added up afterwards.

The copies of the baskets are most of what is shuffled, so they travel in compressed parcels. Items
are numbered by popularity, and a basket is written as the gaps between its numbers, mostly small.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    xxhash64,
)

from tallyline.operators.joins import Lookup, cluster_by, lookup_join
from tallyline.operators.ordering import number_rows
from tallyline.operators.ranking import check_k, top_k_per_group
from tallyline.session import shuffle_partitions
from tallyline.workspace import checkpoint, checkpoint_and_measure

CHUNK_SIZE = 4096
# A partner takes about two bytes in a parcel, so a tile is sent some 32 MB at most.
PAIRS_PER_TILE = 16_000_000

# An item's code holds the number of its baskets and, in so many bits below, its place among all.
_POSITION_BITS = 31


def nearest_items(
    contents: DataFrame, k: int, min_shared: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """From distinct rows (`basket`, `item`), each `item`'s k best by Jaccard `similarity`.

    The rows also have the `other` item, its `place` and `n_shared`, which is at least `min_shared`.
    Ties go to the smaller item. Baskets travel in arrays of about `chunk_size` items, which has no
    effect on the result. The input should be checkpointed, and have fewer than 2 ** 31 items.
    """
    check_k(k)
    competing = contents.groupBy("item").count().filter(col("count") >= min_shared)
    numbered = number_rows(checkpoint(competing), [desc("count"), "item"], "place")
    # There are fewer different counts than the square root of twice the number of rows.
    steps = sorted(
        numbered.groupBy("count").agg(F.min("place")).collect(), reverse=True
    )
    code = f"shiftleft(count, {_POSITION_BITS}) + place AS code"
    items = Lookup(numbered.selectExpr("item", code))
    coded = checkpoint(items.attach(contents, "item").drop("item"))
    count_partners = _make_tile_counter(
        k, min_shared, np.array(steps, np.int64).reshape(-1, 2)
    )
    counts = checkpoint(
        _build_tiles(coded, chunk_size)
        .groupBy("tile")
        .applyInArrow(count_partners, "a long, b long, n_shared long, is_whole boolean")
    )
    summed = (
        counts.filter("NOT is_whole")
        .groupBy("a", "b")
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    n_either = (
        f"shiftright(a, {_POSITION_BITS}) + shiftright(b, {_POSITION_BITS}) - n_shared"
    )
    rivals = counts.filter("is_whole").drop("is_whole")
    rivals = rivals.union(checkpoint(summed.filter(col("n_shared") >= min_shared)))
    scored = items.renamed("other", "b").attach(rivals, "b")
    scored = scored.withColumn("similarity", expr(f"n_shared / ({n_either})")).drop("b")
    best = checkpoint(top_k_per_group(scored, ["a"], [desc("similarity"), "other"], k))
    named = items.renamed("item", "a").attach(best, "a")
    return named.select("item", "other", "place", "n_shared", "similarity")


def _build_tiles(coded: DataFrame, chunk_size: int) -> DataFrame:
    """The parcels of each `tile`, with its items in some baskets and their partners there."""
    sizes, totals = checkpoint_and_measure(
        coded.groupBy("basket").count(),
        n_rows=expr("coalesce(sum(count), 1)"),
        n_pairs=expr("coalesce(sum(double(count) * count), 0)"),
    )
    n_tasks = shuffle_partitions(coded.sparkSession)
    n_tiles = max(4 * n_tasks, int(totals["n_pairs"] / PAIRS_PER_TILE))
    n_parts = ceil(shiftright("code", _POSITION_BITS) * (n_tiles / totals["n_rows"]))
    tile = pmod(xxhash64("code", pmod(xxhash64("basket"), n_parts)), lit(n_tiles))
    entry = shiftleft(col("code") % (1 << _POSITION_BITS), _POSITION_BITS) + col("tile")

    large = sizes.filter(col("count") > chunk_size)
    n_chunks = ceil(coalesce("count", lit(1)) / chunk_size)
    chunks = checkpoint(
        cluster_by(lookup_join(coded, large, "basket", "left"), "basket")
        .withColumns({"tile": tile, "n_chunks": n_chunks})
        .groupBy("basket", "n_chunks", expr("tile % n_chunks AS chunk"))
        .agg(sort_array(collect_list(entry)).alias("items"))
    )
    cut = chunks.filter("n_chunks > 1")
    crossed = (
        cut.withColumn("chunk", expr("explode(sequence(0, n_chunks - 1))"))
        .repartition(n_tiles // 4, "basket", "chunk")
        .join(
            cut.withColumnRenamed("items", "partners").hint("merge"),
            ["basket", "chunk"],
        )
    )
    return (
        chunks.filter("n_chunks = 1")
        .selectExpr("items", "items AS partners")
        .union(crossed.select("items", "partners"))
        .mapInArrow(
            _make_tile_packer(),
            "tile long, n_baskets long, n_bytes long, parcel binary",
        )
        .repartition(n_tiles // 4, "tile")
    )


def _make_tile_packer() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """What makes a parcel for each tile from sorted entries, each a place with a tile below it.

    A parcel lists how many of the tile's items each basket has, how many partners, those items,
    and the gaps between those partners. Bytes of equal rank lie together, which compresses best.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lengths = pc.list_value_length(batch["partners"]).to_numpy()
            starts = lengths.cumsum() - lengths
            partners = batch["partners"].flatten().to_numpy() >> _POSITION_BITS
            gaps = np.diff(partners, prepend=0)
            gaps[starts] = partners[starts]
            items, tiles = np.divmod(
                batch["items"].flatten().to_numpy(), 1 << _POSITION_BITS
            )
            rows = pc.list_parent_indices(batch["items"]).to_numpy()
            order = tiles.argsort(kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(tiles[order])) + 1):
                baskets, n_items = np.unique(rows[own], return_counts=True)
                n_partners = lengths[baskets]
                shifts = np.repeat(
                    starts[baskets] + n_partners - n_partners.cumsum(), n_partners
                )
                parts = [
                    n_items,
                    n_partners,
                    items[own],
                    gaps[shifts + np.arange(len(shifts))],
                ]
                plain = (
                    np.concatenate(parts)
                    .astype("<i4")
                    .view("u1")
                    .reshape(-1, 4)
                    .T.tobytes()
                )
                parcel = pa.compress(plain, "zstd", asbytes=True)
                yield pa.record_batch(
                    [tiles[own[:1]], [len(baskets)], [len(plain)], [parcel]],
                    ["tile", "n_baskets", "n_bytes", "parcel"],
                )

    return pack


def _make_tile_counter(
    k: int, min_shared: int, steps: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    """What a tile does. An item whose baskets are not all here passes on all its counts.

    `steps` has each number of baskets that an item is in, and the first place with that number.
    """
    step_sizes, step_places = steps.T.copy()

    def size_at(places: np.ndarray) -> np.ndarray:
        return step_sizes[step_places.searchsorted(places, "right") - 1]

    def unpack(
        n_baskets: int, n_bytes: int, parcel: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        """The items of a parcel, each with the array of its partners."""
        planes = np.frombuffer(pa.decompress(parcel, n_bytes, "zstd"), "u1").reshape(
            4, -1
        )
        numbers = planes.T.copy().view("<i4").ravel()
        n_items, n_partners, rest = np.split(numbers, [n_baskets, 2 * n_baskets])
        items, gaps = np.split(rest, [n_items.sum()])
        ends, sums = n_partners.cumsum(), gaps.cumsum()
        starts = ends - n_partners
        partners = (sums - np.repeat(sums[starts] - gaps[starts], n_partners)).astype(
            np.int32
        )
        baskets = np.fromiter((partners[i:j] for i, j in zip(starts, ends)), object)
        return items.copy(), np.repeat(baskets, n_items)

    def leading(similarity: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The k best and what ties with them. Places settle ties only among equal sizes."""
        order = np.argsort(-similarity, kind="stable")
        best, rest = order[:k], order[k:]
        tied = rest[similarity[rest] == similarity[best[-1:]]]
        among_equals = np.arange(len(tied)) - np.searchsorted(
            -sizes[tied], -sizes[tied]
        )
        return np.concatenate([best, tied[among_equals < k]])

    def count_partners(tile: pa.Table) -> pa.Table:
        parcels = (unpack(**row) for row in tile.drop_columns("tile").to_pylist())
        items, baskets = map(np.concatenate, zip(*parcels))
        order = items.argsort()
        distinct, starts = np.unique(items[order], return_index=True)
        found = []
        for item, size, own in zip(
            distinct, size_at(distinct), np.split(order, starts[1:])
        ):
            partners, shared = np.unique(
                np.concatenate(baskets[own]), return_counts=True
            )
            kept = np.flatnonzero(partners != item)
            if is_whole := shared[partners.searchsorted(item)] == size:
                kept = kept[shared[kept] >= min_shared]
                if len(kept) > k:
                    sizes = size_at(partners[kept])
                    kept = kept[
                        leading(shared[kept] / (size + sizes - shared[kept]), sizes)
                    ]
            found.append(
                np.broadcast_arrays(item, partners[kept], shared[kept], is_whole)
            )
        a, b, n_shared, is_whole = map(np.concatenate, zip(*found))
        a, b = ((size_at(places) << _POSITION_BITS) + places for places in (a, b))
        return pa.table({"a": a, "b": b, "n_shared": n_shared, "is_whole": is_whole})

    return count_partners
