"""Count drift: learn the normal source-target gap of each table and flag outliers.

Between a source and a target that is still being loaded, or that keeps its own retention,
some gap is expected. For each key present on both sides the relative gap is
``(target - source) / max(source, 1)``. Each table's normal gap is its median gap, and its
spread the median absolute deviation (MAD), both from ``percentile_approx`` sketches that
aggregate partially, so a table with millions of partitions is never gathered in one task.
Both are averaged with the warehouse-wide median and MAD, which count like ``prior_partitions``
further keys: a small table leans on the warehouse, a large one on itself. A key is anomalous when its gap lies more than ``threshold`` scaled MADs from the
normal gap (with a floor on the spread), or when it exists on one side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.text import replace_literal
from warehouse_migrate.session import checkpointed
from warehouse_migrate.settings import MigrationSettings

# Gaps further than this many scaled MADs from the table's median gap are anomalous.
THRESHOLD = 5.0
# Consistency constant that turns a MAD into a standard-deviation estimate for normal data.
MAD_SCALE = 1.4826
# Smallest spread considered, so tables with identical gaps do not flag rounding noise.
MIN_SPREAD = 0.001
# How many compared keys the warehouse-wide baseline counts for.
PRIOR_PARTITIONS = 5
# Accuracy of the percentile sketches (rank error about 1 / ACCURACY of the group size).
ACCURACY = 10_000

DRIFT_COLUMNS = [
    "db", "tbl", "part_spec", "source_count", "target_count", "rel_gap", "expected_gap", "spread", "score", "reason",
]


def compared_keys(source: DataFrame, target: DataFrame, settings: MigrationSettings | None) -> DataFrame:
    """Every key of either side with both counts (null where absent), source renamed."""
    renamed = source
    if settings is not None and settings.renames:
        renamed = source.withColumn("db", replace_literal("db", settings.old_name, settings.new_name))
    s = renamed.select("db", "tbl", F.col("part_spec").alias("s_spec"), F.col("row_count").alias("source_count"))
    t = target.select(
        F.col("db").alias("t_db"), F.col("tbl").alias("t_tbl"), F.col("part_spec").alias("t_spec"),
        F.col("row_count").alias("target_count"),
    )
    cond = (F.col("db") == F.col("t_db")) & (F.col("tbl") == F.col("t_tbl")) & F.col("s_spec").eqNullSafe(F.col("t_spec"))
    return s.join(t, cond, "full_outer").select(
        F.coalesce("t_db", "db").alias("db"),
        F.coalesce("t_tbl", "tbl").alias("tbl"),
        F.when(F.col("t_db").isNotNull(), F.col("t_spec")).otherwise(F.col("s_spec")).alias("part_spec"),
        "source_count",
        "target_count",
    )


def count_drift_anomalies(
    source: DataFrame,
    target: DataFrame,
    settings: MigrationSettings | None = None,
    threshold: float = THRESHOLD,
    prior_partitions: int = PRIOR_PARTITIONS,
) -> DataFrame:
    """Keys whose source-target gap is anomalous for their table, with the evidence."""
    # Every baseline below reads these keys again, so they are stored once.
    keys = checkpointed(compared_keys(source, target, settings))
    gap = (F.col("target_count") - F.col("source_count")) / F.greatest(F.col("source_count"), F.lit(1))
    both = keys.filter(F.col("source_count").isNotNull() & F.col("target_count").isNotNull()).withColumn(
        "rel_gap", gap.cast("double")
    )
    per_table = both.groupBy("db", "tbl").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("rel_gap", 0.5, ACCURACY).alias("_median")
    )
    # The warehouse-wide baseline is two numbers, computed as global aggregates and passed
    # back as literals.
    g_median = both.agg(F.percentile_approx("rel_gap", 0.5, ACCURACY)).collect()[0][0]
    med = both.join(per_table, ["db", "tbl"]).withColumn("_g_median", F.lit(g_median).cast("double"))
    med = med.withColumn("_dev", F.abs(F.col("rel_gap") - F.col("_median"))).withColumn(
        "_g_dev", F.abs(F.col("rel_gap") - F.col("_g_median"))
    )
    mads = med.groupBy("db", "tbl").agg(F.percentile_approx("_dev", 0.5, ACCURACY).alias("_mad"))
    g_mad = med.agg(F.percentile_approx("_g_dev", 0.5, ACCURACY)).collect()[0][0]
    scored = med.join(mads, ["db", "tbl"]).withColumn("_g_mad", F.lit(g_mad).cast("double"))
    own = F.col("_n") / (F.col("_n") + prior_partitions)
    expected = own * F.col("_median") + (1 - own) * F.col("_g_median")
    spread = F.greatest((own * F.col("_mad") + (1 - own) * F.col("_g_mad")) * MAD_SCALE, F.lit(MIN_SPREAD))
    scored = scored.select(
        "db", "tbl", "part_spec", "source_count", "target_count", "rel_gap",
        expected.cast("double").alias("expected_gap"), spread.cast("double").alias("spread"),
    ).withColumn("score", F.abs(F.col("rel_gap") - F.col("expected_gap")) / F.col("spread"))
    outliers = scored.filter(F.col("score") > threshold).withColumn("reason", F.lit("gap_outlier"))
    one_sided = keys.filter(F.col("source_count").isNull() | F.col("target_count").isNull()).select(
        "db", "tbl", "part_spec", "source_count", "target_count",
        F.lit(None).cast("double").alias("rel_gap"), F.lit(None).cast("double").alias("expected_gap"),
        F.lit(None).cast("double").alias("spread"), F.lit(None).cast("double").alias("score"),
        F.when(F.col("target_count").isNull(), F.lit("missing_in_target")).otherwise(F.lit("missing_in_source")).alias(
            "reason"
        ),
    )
    return outliers.select(*DRIFT_COLUMNS).unionByName(one_sided.select(*DRIFT_COLUMNS))
