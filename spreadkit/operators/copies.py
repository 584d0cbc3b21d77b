"""Finding files that landed again under another path.

Files are equal when they have the same lines in the same order. Comparing all of them line by line
would move every line, so the search narrows in three steps:

1. A digest that ignores order needs no line positions and adds up wherever lines are read. Most files
   are alone with theirs.
2. The lines of the others are numbered. A digest of numbered lines depends on order and still adds up over
   tasks.
3. Files that agree in both are compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadkit.session import materialize

# Lines that are numbered together; a larger file is numbered in several tasks.
LINES_PER_RUN = 1_000_000


def numbered_in_file(lines: DataFrame, lines_per_run: int = LINES_PER_RUN) -> DataFrame:
    """Add ``pos``, the 0-based place of a line in its file (``path``) by ascending ``line_id``."""
    cut = lines.withColumn("run", F.floor(F.col("line_id") / lines_per_run))
    sizes = cut.groupBy("path", "run").agg(F.count(F.lit(1)).alias("held"))
    before = F.sum("held").over(Window.partitionBy("path").orderBy("run")) - F.col("held")
    within = F.row_number().over(Window.partitionBy("path", "run").orderBy("line_id")) - 1
    starts = sizes.select("path", "run", before.alias("start"))
    return cut.withColumn("within", within).join(starts, ["path", "run"]).select(
        *lines.columns, (F.col("start") + F.col("within")).alias("pos")
    )


def copied_files(lines: DataFrame, lines_per_run: int = LINES_PER_RUN) -> DataFrame:
    """Files that repeat an earlier one: ``path, original``.

    ``lines`` holds ``line_id, path, landed_at, line``; the lines of a path share ``landed_at``. Of equal
    files the first landed is the original (ties: smallest path), whatever their paths say.
    """
    lines = lines.select("line_id", "path", "landed_at", "line")
    files = lines.groupBy("path").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("line")).alias("any_order")
    )
    alike = Window.partitionBy("n", "any_order")
    suspects = materialize(files.withColumn("others", F.count(F.lit(1)).over(alike)).where("others > 1").select("path", "landed_at", "n"))
    held = materialize(
        numbered_in_file(lines.join(suspects.select("path"), "path", "left_semi"), lines_per_run).select("path", "pos", "line")
    )

    digests = held.groupBy("path").agg(
        F.bit_xor(F.xxhash64("pos", "line")).alias("digest"), F.bit_xor(F.xxhash64("line", "pos")).alias("check")
    )
    first = F.min(F.struct("landed_at", "path")).over(Window.partitionBy("n", "digest", "check"))["path"]
    likely = suspects.join(digests, "path").select("path", first.alias("original"), "n").where("path <> original")

    originals = held.select(F.col("path").alias("original"), "pos", F.col("line").alias("other"))
    compared = held.join(likely, "path").join(originals, ["original", "pos"]).where("line = other")
    return compared.groupBy("path", "original", "n").agg(F.count(F.lit(1)).alias("same")).where("same = n").select("path", "original")
