"""Reading out the marketing experiment: effects of the treatment, and whether its arms were alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.parsing import number_or_zero
from tillcast.sources.tables import read_raw

ROLES = {"conversion": "outcome", "visit": "outcome", "exposure": "delivery"}
#: Deviations of a normal distribution that leave 5% outside.
NORMAL_95 = 1.96


def arm_differences(trials: DataFrame, roles: dict[str, str], treatment: str = "treatment") -> DataFrame:
    """Treated minus control mean of each numeric column in ``roles``, with its standard error, 95%
    range and standardised size; one row per column.

    All columns are measured in one pass with partial sums, so the arms' sizes do not matter. A
    column with one value throughout has no difference and no variance, whatever rounding says."""
    arms = {"treated": F.col(treatment) == 1, "control": F.col(treatment) == 0}
    of = lambda arm, name: F.when(arms[arm], F.col(name))

    def measure(name: str, role: str) -> Column:
        per_arm = [x for arm in arms for x in (
            F.count(of(arm, name)).alias(f"n_{arm}"), F.avg(of(arm, name)).alias(f"mean_{arm}"),
            F.when(F.count(of(arm, name)) > 1, F.when(F.min(of(arm, name)) == F.max(of(arm, name)), 0.0)
                   .otherwise(F.var_samp(of(arm, name)))).alias(f"var_{arm}"))]
        both = F.when(arms["treated"] | arms["control"], F.col(name))
        return F.struct(F.lit(name).alias("measure"), F.lit(role).alias("role"), *per_arm,
                        (F.min(both) == F.max(both)).alias("constant"))

    rows = trials.agg(F.array(*[measure(n, r) for n, r in roles.items()]).alias("m")).select(F.inline("m"))
    difference = F.col("mean_treated") - F.col("mean_control")
    effects = rows.withColumn("difference", F.when(F.col("constant") & difference.isNotNull(), 0.0)
                              .otherwise(difference)).withColumn(
        "std_error", F.sqrt(F.col("var_treated") / F.nullif("n_treated", F.lit(0))
                            + F.col("var_control") / F.nullif("n_control", F.lit(0))))
    reach = F.col("std_error") * NORMAL_95
    return effects.select(
        "measure", "role", "n_treated", "n_control", "mean_treated", "mean_control", "difference", "std_error",
        (F.col("difference") - reach).alias("ci_low"), (F.col("difference") + reach).alias("ci_high"),
        F.try_divide("difference", F.sqrt((F.col("var_treated") + F.col("var_control")) / 2))
        .alias("std_difference"))


def experiment_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The treatment's effect on conversions, visits and exposure, and the balance of all features."""
    raw = read_raw(spark, tables_dir, "uplift_trials")
    features = [f for f in raw.schema if f.name.startswith("f")]
    trials = raw.select("treatment", *[F.col(c).cast("double").alias(c) for c in ROLES],
                        *[number_or_zero(f.name, f.dataType).alias(f.name) for f in features])
    return arm_differences(trials, ROLES | {f.name: "feature" for f in features})
