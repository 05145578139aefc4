"""How late payments restate a campaign's days after they ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard.functions.timefn import day_of
from salesboard.operators.campaign import CampaignCohorts
from salesboard.operators.changes import report_changes
from salesboard.operators.measures import MEASURES, measure_type
from salesboard.plans.campaigns import campaign_specs
from salesboard.plans.refresh import refresh_run_clock

_DAYS = T.StructType([
    T.StructField("report_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("first_run_id", T.LongType()), T.StructField("first_now", T.TimestampNTZType()),
    T.StructField("latest_run_id", T.LongType()), T.StructField("latest_now", T.TimestampNTZType()),
])


def campaign_day_restatement(payments, products, campaigns, refresh_runs) -> DataFrame:
    """Each campaign day as the first refresh after its end showed it, beside the latest refresh.

    A report at any time is the sum of all changes loaded by then, so one pass over the changes gives both values of
    every day. Days that no refresh followed are left out; a day without payments has zeros.
    """
    clock = refresh_run_clock(refresh_runs)
    per_day = clock.groupBy(day_of(F.col("local_now")).alias("day")).agg(F.min(F.struct("local_now", "run_id")).alias("run"))
    runs = [(r["run"]["local_now"], r["run"]["run_id"]) for r in per_day.orderBy("day").collect()]  # one a calendar day
    latest = clock.orderBy(F.desc("local_now"), "run_id").first()
    specs, days = campaign_specs(campaigns), []
    for spec in specs:
        for day in (spec.start + dt.timedelta(days=i) for i in range((spec.end - spec.start).days + 1)):
            later = [run for run in runs if run[0].date() > day]
            if later:
                days.append((spec.report_id, day, later[0][1], later[0][0], latest["run_id"], latest["local_now"]))
    days = payments.sparkSession.createDataFrame(days, _DAYS)
    changes = report_changes(CampaignCohorts(payments, products, specs))

    def value(measure: str, moment: str):
        seen = F.when(F.col("loaded_at") <= F.col(f"{moment}_now"), F.col(measure))
        return F.coalesce(F.sum(seen), F.lit(0)).cast(measure_type(measure)).alias(f"{moment}_{measure}")

    return days.join(changes, ["report_id", "day"], "left").groupBy(
        F.col("report_id").alias("campaign_id"), "day", "first_run_id", "latest_run_id",
    ).agg(*[value(m, moment) for moment in ("first", "latest") for m in MEASURES]).orderBy("campaign_id", "day")
