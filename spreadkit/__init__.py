"""spreadkit: distributed class counting, point-set spread and diverse selection on Spark.

The library is organised by layer:

* ``spreadkit.sources``   - reading tables and landed text files, parsing lines into records,
  points and vectors, with every rejected line kept and explained.
* ``spreadkit.functions`` - column expressions (tokenizing, number syntax, distances, seeded
  hash order, UTC day) that stay inside Spark's code-generated JVM stages.
* ``spreadkit.operators`` - DataFrame in, DataFrame out operators: class counts, partition
  layout, pairwise distances, convex hull, diameters, farthest-first centers, coresets,
  greedy matching and depot assignment.
* ``spreadkit.plans``     - table-level reports and batch jobs built from the operators; each
  report takes ``(spark, tables_dir)``.
* ``spreadkit.streaming`` - Structured Streaming jobs over folders of landing files.
"""

__version__ = "0.1.0"
