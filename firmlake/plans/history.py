"""Periods: versions of every establishment, and certifications without a break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.normalize import pad_identifier, strip_unicode
from firmlake.operators.sketches import distinct_sketches, running_distinct
from firmlake.plans.quality import ESTABLISHMENT_COLUMNS, STAMP
from firmlake.sources.tables import ORDER_COL, read_table

VERSIONED = [c for c in ESTABLISHMENT_COLUMNS if c not in ("siret", STAMP)]


def establishment_history(est: DataFrame) -> DataFrame:
    """Every version of an establishment with ``valid_from`` and, unless it is current, ``valid_to``.

    Of rows with one stamp the last in file order counts; an aggregation finds it, so
    repeats of a row never reach the window.  Rows that only renew the stamp
    start no version.
    """
    stamps = est.groupBy("siret", STAMP).agg(F.max_by(F.struct(*VERSIONED), ORDER_COL).alias("row"))
    in_time = Window.partitionBy("siret").orderBy(STAMP)
    before = F.lag(F.struct("row")).over(in_time)
    versions = stamps.withColumn("_new", before.isNull() | ~before["row"].eqNullSafe(F.col("row"))).where("_new")
    return versions.select("siret", "row.*", F.col(STAMP).alias("valid_from"), F.lead(STAMP).over(in_time).alias("valid_to"))


def _day(text: str) -> Column:
    """A date written as YYYY-MM-DD; NULL for anything else."""
    day = strip_unicode(text)
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def certification_periods(cert: DataFrame) -> DataFrame:
    """``(siret, domain, valid_from, valid_to, qualifications)``: when a firm was certified without a break.

    Validities that overlap or follow each other day by day form one period.  It
    has no end if one of them has none.
    """
    keys = ["siret", "domain"]
    rows = cert.select(pad_identifier("siret", 14).alias("siret"), F.col("domaine").alias("domain"), _day("lien_date_debut").alias("first"),
                       _day("lien_date_fin").alias("last"), F.col("code_qualification").alias("code")) \
        .where("first is not null and (last is null or last >= first)").distinct()
    # A row's end as a number of days; an open one is later than any other.
    end = F.coalesce(F.unix_date("last"), F.lit(1 << 30))
    earlier = Window.partitionBy(*keys).orderBy("first", "last", "code")
    reached = F.max(end).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("_starts", F.coalesce(F.unix_date("first") > reached + 1, F.lit(True)).cast("int"))
    return starts.withColumn("_period", F.sum("_starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*keys, "_period").agg(
            F.min("first").alias("valid_from"), F.when(F.count_if(F.col("last").isNull()) == 0, F.max("last")).alias("valid_to"),
            F.count_distinct("code").alias("qualifications")).drop("_period")


# ---------------------------------------------------------------- from stored tables

def versions_of_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    return establishment_history(read_table(spark, base_dir, "establishments", with_order=True))


def periods_of_certification(spark: SparkSession, base_dir: str) -> DataFrame:
    return certification_periods(read_table(spark, base_dir, "certifications"))


def known_establishments_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of processing, how many extract rows, establishments and companies were known by its end (estimated)."""
    est = read_table(spark, base_dir, "establishments").select(F.date_format(STAMP, "yyyy-MM").alias("month"), "siret", "siren")
    return running_distinct(distinct_sketches(est, "month", ["siret", "siren"]), "month", ["siret", "siren"])
