"""Streaming class counts over raw text files landing in rounds, with a restart per round."""

import os
import tempfile

from spreadkit.operators import counting as C
from spreadkit.streaming import landing


def test_text_landing_counts_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="spreadkit-stream-")
    land, out, ckpt = (os.path.join(root, n) for n in ("landing", "out", "ckpt"))
    os.makedirs(land)
    # Made-up label files, including a blank line and a line with two records.
    files = [["1 a", "2 b", ""], ["3 a 4 c", "5 a"], ["6 b", "7 maxPartitionSize"]]
    all_lines = []
    for i, lines in enumerate(files):
        with open(os.path.join(land, f"f{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
        all_lines += lines
        landing.start_class_counts(spark, land, out, ckpt, fmt="text").awaitTermination()
        top_dir = os.path.join(root, "top")
        landing.start_top_class(spark, land, top_dir, os.path.join(root, "top-ckpt"), fmt="text").awaitTermination()
    got = sorted((r["class"], r["n"]) for r in landing.latest_table(spark, out).collect())
    want_df = C.class_counts(C.tokenize_classes(spark.createDataFrame([(line,) for line in all_lines], "line string"), line_id=None))
    assert got == sorted((r["class"], r["n"]) for r in want_df.collect())
    assert [(r["class"], r["n"]) for r in landing.latest_table(spark, os.path.join(root, "top")).collect()] == [("a", 3)]


def test_command_line_jobs(spark, sf_dir):
    from spreadkit.plans import cli

    root = tempfile.mkdtemp(prefix="spreadkit-cli-")
    lines = os.path.join(sf_dir, "pickup_lines.parquet")
    out = cli.run(["diameter", "--lines", lines, "--k-sample", "10"], spark)
    methods = {r["method"]: r["diameter"] for r in out["result"]}
    assert methods["exact"] / 2 <= methods["sampled"] <= methods["exact"]
    assert set(out["seconds"]) == {"load", "exact", "sampled", "kcenter"}
    hull = cli.run(["hull-diameter", "--lines", lines, "--hull", os.path.join(root, "hull")], spark)
    assert hull["result"][0]["diameter"] == methods["exact"]
    state = os.path.join(root, "state")
    first = cli.run(["upsert-class-counts", "--lines", os.path.join(sf_dir, "class_lines.parquet"), "--state", state,
                     "--cutoff", "2026-06-30T23:59:59+00:00"], spark)
    second = cli.run(["upsert-class-counts", "--lines", os.path.join(sf_dir, "class_lines.parquet"), "--state", state], spark)
    assert (first["version"], second["version"]) == (0, 1)
