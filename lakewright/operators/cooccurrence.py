"""Each item's most frequent companions across baskets, exactly.

Only small baskets are turned into pairs, which tasks count before the shuffle. A large one, such as
a shared account's, would give millions. Instead the item-by-item matrix is cut into tiles, and each
tile's task adds its slice of the large baskets to the counts and returns only each row's best.
The catalog alone decides the number of tiles, so what is shuffled grows in step with the baskets.
"""

import math
import sys
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakewright.operators.dedup import top_n_per_group
from lakewright.operators.skew import lookup
from lakewright.workspace import materialize, materialize_with_count, observe_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_BASKET_ITEMS = 128

# A tile's task holds a matrix of about this many items squared, and about this many items of
# large baskets for each of its two sides. It multiplies this many baskets at a time.
TILE_ITEMS = 768
TILE_ENTRIES = 1_000_000
_BASKETS_PER_PRODUCT = 2_048


def _tile_counts(
    entries: pd.DataFrame, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """How many baskets of ``entries`` hold each pair of a row and a column item: a product of 0/1 matrices."""
    counts = np.zeros((len(rows), len(columns)), np.int64)
    entries = entries[entries.groupby("basket")["is_row"].transform("nunique") == 2]
    lot, slot = np.divmod(entries["basket"].factorize()[0], _BASKETS_PER_PRODUCT)
    for _, part in entries.assign(slot=slot).groupby(lot):
        sides = []
        for items, side in (
            (rows, part[part["is_row"]]),
            (columns, part[~part["is_row"]]),
        ):
            sides.append(np.zeros((part["slot"].max() + 1, len(items)), np.float32))
            sides[-1][side["slot"], items.searchsorted(side["item"])] = 1
        counts += (sides[0].T @ sides[1]).astype(np.int64)
    counts[rows[:, None] == columns] = 0
    return counts


def _count_pairs_in_tile(entries: pd.DataFrame) -> pd.DataFrame:
    rows, columns = (
        np.unique(entries["item"][entries["is_row"] == side]) for side in (True, False)
    )
    counts = _tile_counts(entries, rows, columns)
    row, column = np.nonzero(counts)
    return pd.DataFrame(
        {"item": rows[row], "other": columns[column], "n_common": counts[row, column]}
    )


def _top_k_in_tile(
    pairs: pd.DataFrame, entries: pd.DataFrame, k: int, min_common: int
) -> pd.DataFrame:
    items = entries["item"].to_numpy()
    is_row = entries["is_row"].to_numpy(bool)
    rows = np.union1d(pairs["item"], items[is_row])
    columns = np.union1d(pairs["other"], items[~is_row])
    counts = _tile_counts(entries, rows, columns)
    counts[
        rows.searchsorted(pairs["item"]), columns.searchsorted(pairs["other"])
    ] += pairs["n_common"]
    best = np.argsort(-counts, axis=1, kind="stable")[:, :k]
    row, place = np.nonzero(np.take_along_axis(counts, best, axis=1) >= min_common)
    column = best[row, place]
    return pd.DataFrame(
        {"item": rows[row], "other": columns[column], "n_common": counts[row, column]}
    )


def _small_basket_counts(entries: DataFrame) -> DataFrame:
    baskets = entries.groupBy("basket").agg(collect_list("item").alias("items"))
    pairs = baskets.select(explode("items").alias("item"), "items").select(
        "item", explode("items").alias("other")
    )
    return (
        pairs.where(col("item") != col("other"))
        .groupBy("item", "other")
        .agg(count("*").alias("n_common"))
    )


def _in_tiles(large: DataFrame, n_bands: int) -> DataFrame:
    """Each entry once for every ``tile`` in whose rows or columns its item lies."""
    band = pmod(xxhash64("item"), lit(n_bands))
    across = col("across")
    sides = large.withColumn(
        "across", explode(sequence(lit(0), lit(n_bands - 1)))
    ).withColumn("is_row", explode(lit([True, False])))
    tile = when(col("is_row"), band * n_bands + across).otherwise(
        across * n_bands + band
    )
    return sides.select(tile.alias("tile"), "basket", "item", "is_row")


def _top_k_by_tile(
    pairs: DataFrame,
    large: DataFrame,
    n_bands: int,
    n_shares: int,
    k: int,
    min_common: int,
) -> DataFrame:
    """Baskets are dealt into ``n_shares``. All but the first are counted into ``pairs`` before the best are chosen."""
    tiled = _in_tiles(large, n_bands).withColumn(
        "share", pmod(xxhash64("basket"), lit(n_shares))
    )
    if n_shares > 1:
        partial_counts = (
            tiled.where("share > 0")
            .groupBy("tile", "share")
            .applyInPandas(_count_pairs_in_tile, pairs.schema)
        )
        pairs = (
            pairs.union(partial_counts)
            .groupBy("item", "other")
            .agg(F.sum("n_common").alias("n_common"))
        )
    item_band, other_band = (
        pmod(xxhash64(name), lit(n_bands)) for name in ("item", "other")
    )
    n_tasks = max(pairs.sparkSession.sparkContext.defaultParallelism, n_bands)
    counted = pairs.withColumn("tile", item_band * n_bands + other_band).repartition(
        n_tasks, "tile"
    )
    best = partial(_top_k_in_tile, k=k, min_common=min_common)
    tiles = counted.groupBy("tile").cogroup(
        tiled.where("share = 0").repartition(n_tasks, "tile").groupBy("tile")
    )
    return tiles.applyInPandas(
        lambda counts, entries: best(counts, entries), pairs.schema
    )


def top_cooccurring_items(
    entries: DataFrame,
    k: int,
    min_common: int = 1,
    small_basket: int = SMALL_BASKET_ITEMS,
    tile_items: int = TILE_ITEMS,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """For each ``item``, the ``k`` others that share most baskets with it, and at least ``min_common``.

    ``entries`` are rows of non-null ``basket`` and ``item``; repeats count once. Gives ``item``,
    ``place``, ``other``, ``n_common`` and ``jaccard``, with ties going to the lesser other.
    """
    entries = materialize(entries.select("basket", "item").distinct(), "entries")
    popularity = (
        entries.groupBy("item")
        .agg(count("*").alias("n_item"))
        .where(col("n_item") >= min_common)
    )
    popularity, n_items = materialize_with_count(popularity, "popularity")
    large = (
        entries.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > small_basket)
    )
    large, seen = observe_metrics(large, n_entries=coalesce(F.sum("size"), lit(0)))
    large = materialize(large, "large-baskets")

    frequent = materialize(
        lookup(entries, popularity, ["item"], "left_semi"), "entries"
    )
    candidates = _small_basket_counts(lookup(frequent, large, ["basket"], "left_anti"))
    if n_entries := seen.get["n_entries"]:
        n_bands = max(math.ceil(n_items / tile_items), 1)
        n_shares = math.ceil(n_entries / n_bands / tile_entries)
        in_large = lookup(frequent, large, ["basket"], "left_semi")
        candidates = _top_k_by_tile(
            candidates, in_large, n_bands, n_shares, k, min_common
        )

    often = candidates.where(col("n_common") >= min_common)
    best = top_n_per_group(often, ["item"], [desc("n_common"), "other"], k).join(
        popularity, "item"
    )
    sized = lookup(
        best, popularity.toDF("other", "n_other"), ["other"], "inner", store_rows=True
    )
    jaccard = col("n_common") / (col("n_item") + col("n_other") - col("n_common"))
    return sized.select("item", "place", "other", "n_common", jaccard.alias("jaccard"))
