"""Building blocks for joins of rows that resemble each other: work tables, components, tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.components import connected_components, stored

__all__ = ["connected_components", "stored", "tiled"]

TILE_ROWS = 2048


def tiled(rows: DataFrame, group: str, member: str, minor: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Copies of ``rows`` with (first, second, side) so that pairs meet in tiles of bounded size.

    Every two rows of a group of which at least one is ``minor`` meet in exactly one tile: within
    one part if ``first = second``, otherwise as a row of side 0 and a row of side 1.  Pairs of two
    major rows do not meet, so a group may have any number of these at a cost in proportion.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count_if(minor) / tile_rows).cast("int").alias("minors"),
                                    F.ceil(F.count_if(~F.col(minor)) / tile_rows).cast("int").alias("majors"))
    part = F.expr(f"int(pmod(xxhash64({member}), if({minor}, minors, majors)))")
    tiles = F.expr(f"""if({minor},
        concat(transform(sequence(0, minors - 1), j -> struct(least(part, j) as first, greatest(part, j) as second,
                                                            int(j < part) as side)),
               if(majors > 0, transform(sequence(0, greatest(majors, 1) - 1),
                                        j -> struct(part as first, minors + j as second, 0 as side)), array())),
        transform(sequence(0, greatest(minors, 1) - 1), i -> struct(i as first, minors + part as second, 1 as side)))""")
    return (rows.join(sizes.where("minors > 0"), group).withColumn("part", part)
            .withColumn("tile", F.explode(tiles)).select(*rows.columns, "tile.*"))
