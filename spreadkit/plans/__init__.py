"""Table-level reports (``labels``, ``pickups``, ``vectors``) taking ``(spark, tables_dir)``,
batch jobs (``jobs``, ``cli``) and versioned job state (``storage``)."""
