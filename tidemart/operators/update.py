"""Updates of stored tables, expressed as a join that produces the replacement table.

Parquet tables are immutable, so an ``UPDATE t SET c = s.v FROM s`` becomes: left-join the target
to the (unique-keyed) source, take the source value where a source row matched and keep the old
value elsewhere, and write the result as the table's replacement. A match flag, not
``coalesce``, decides, so a matched NULL overwrites too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.checks import union_all
from tidemart.sources.lake import WHOLE, Lake


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str], assignments: dict[str, str]) -> DataFrame:
    """Target rows with ``assignments`` (target column -> source column) applied where ``on`` matches.

    ``source`` must hold at most one row per ``on`` value (aggregate it first); the target keeps
    its row count and column order.
    """
    renamed = source.select(
        *[F.col(k) for k in on],
        *[F.col(src).alias(f"_new_{dst}") for dst, src in assignments.items()],
        F.lit(True).alias("_matched"),
    )
    joined = target.join(renamed, list(on), "left")
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(
                F.when(F.col("_matched"), F.col(f"_new_{c}").cast(target.schema[c].dataType))
                .otherwise(F.col(c))
                .alias(c)
            )
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_stored(lake: Lake, layer: str, name: str, source: DataFrame, on: Sequence[str], assignments: dict[str, str]) -> DataFrame:
    """``update_from`` on a published table, as a new version of it; returns the table as stored then.

    Only parts in which a value changes are written anew. The others keep their folders, and if nothing
    changes the table isn't published again.
    """
    table, run = lake.current(layer)[name], lake.new_run()
    labelled = union_all([lake.read(table, {label}).withColumn("_part", F.lit(label)) for label in table.parts])
    new = source.select(*on, *[F.col(src).alias(f"_new_{dst}") for dst, src in assignments.items()])
    differs = F.lit(False)
    for dst in assignments:
        differs |= ~F.col(dst).eqNullSafe(F.col(f"_new_{dst}"))
    touched = [r["_part"] for r in labelled.join(new, list(on)).where(differs).select("_part").distinct().collect()]
    if touched:
        updated = update_from(labelled.where(F.col("_part").isin(touched)), source, on, assignments)
        if WHOLE in table.parts:
            parts = {WHOLE: lake.write(layer, name, updated.drop("_part"), run)}
        else:
            parts = table.parts | lake.write_parts(layer, name, updated, run, "_part")
        lake.commit(layer, {name: parts}, run)
    return lake.table(layer, name)
