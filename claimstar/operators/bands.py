"""Pairs of rows whose values lie close together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def close_pairs(df: DataFrame, keys: Sequence[str], bands: Mapping[str, tuple[Column, float]], id: str) -> DataFrame:
    """Pairs ``a`` and ``b`` (whole rows) with equal keys that may lie within all bands, each pair once.

    ``bands`` gives, for each dimension, a number and how far it may differ. Space
    is divided into cells of that size, so partners lie in the same or in
    neighbouring cells, and a key with very many rows is spread over its cells.
    All pairs within the bands are found, and some beyond; check the exact
    condition on the result. ``id`` must differ between rows; NULL keys and
    numbers pair with nothing.
    """
    cells = [F.floor(value / size).cast("long").alias(f"_{name}") for name, (value, size) in bands.items()]
    names = [f"_{name}" for name in bands]
    rows = df.select(*keys, *cells, F.struct(*df.columns).alias("a"))
    # Of two opposite neighbours one is enough, as each row looks for its partners.
    steps = [step for step in product((-1, 0, 1), repeat=len(names)) if step >= (0,) * len(names)]
    around = [F.struct(*((F.col(c) + s).alias(c) for c, s in zip(names, step)), F.lit(any(step)).alias("_beside")) for step in steps]
    partners = rows.select(*keys, F.col("a").alias("b"), F.inline(F.array(*around)))
    met = rows.join(partners, [*keys, *names])
    return met.where(F.col("_beside") | (F.col("a")[id] < F.col("b")[id])).select("a", "b")
