"""How exposed hosts are over the history: how long, how badly, and how that changes from scan to scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.functions import risk_score, severity
from exposcope.operators.positions import last_known, ranks
from exposcope.operators.rules import with_catalog_rule
from exposcope.sources.reputation import parse_responses

DAY_SECONDS = 86_400


def days_between(start: Column, end: Column) -> Column:
    """Days of 86,400 seconds between zone-less timestamps, with fractions; no time zone shifts them."""
    gap = end - start
    parts = {"DAY": DAY_SECONDS, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum(F.date_part(F.lit(unit), gap).cast("double") * seconds for unit, seconds in parts.items()) / DAY_SECONDS


def remediation_times(runs: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per service, how many exposures were closed or still last, and the mean and longest time to close.

    A host's sessions are numbered in order. An exposure is an unbroken run of
    these numbers at which the host has the service, on any port; it closes
    when the host's next session starts. Numbering splits a host that is in
    most sessions over many tasks.
    """
    keyed = with_catalog_rule(records.select("ip", "session_id", "service"), catalog)
    found = keyed.select("ip", "session_id", "service_key").distinct()
    dated = found.select("ip", "session_id").distinct().join(runs.select("session_id", "started_at"), "session_id")
    sessions = ranks(dated, ["ip"], [F.col("started_at").asc(), F.col("session_id").asc()], "at")
    following = sessions.select("ip", (F.col("at") - 1).alias("at"), F.col("started_at").alias("next_at"))
    seen = found.join(sessions.join(following, ["ip", "at"], "left"), ["ip", "session_id"])

    # In an unbroken run both numbers grow by one, so their difference names the run.
    placed = ranks(seen, ["ip", "service_key"], [F.col("at").asc()], "place")
    exposures = placed.groupBy("ip", "service_key", F.col("at") - F.col("place")).agg(
        F.min("started_at").alias("opened"), F.max_by("next_at", "at").alias("closed")
    )
    days = days_between(F.col("opened"), F.col("closed"))
    return exposures.groupBy("service_key").agg(
        F.count("*").alias("exposures"),
        F.count("closed").alias("closed"),
        F.count(F.when(F.col("closed").isNull(), 1)).alias("still_open"),
        F.avg(days).alias("mean_days"),
        F.max(days).alias("max_days"),
    )


def reputation_at_scan(runs: DataFrame, records: DataFrame, responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every finding of a known session, scored by the latest usable lookup that was there when the session started.

    Lookups and sessions of a host are merged into one order in time, in which
    each session takes on the last lookup before it: no pair of both is formed.
    """
    usable = parse_responses(responses).filter("lookup_ok")
    known = F.struct("fetched_at", "malicious_reports").alias("known")
    lookups = usable.select("ip", F.col("fetched_at").alias("at"), F.lit(None).cast("long").alias("session_id"), known)
    pairs = records.select("ip", "session_id").distinct()
    dated = pairs.join(runs.select("session_id", F.col("started_at").alias("at")), "session_id")
    events = lookups.distinct().unionByName(dated, allowMissingColumns=True)
    # A lookup at the very start of a session comes before it.
    order = [F.col("at").asc(), F.col("session_id").asc_nulls_first()]
    informed = last_known(events, ["ip"], order, "known").filter("session_id IS NOT NULL")

    current = records.select("record_id", "session_id", "ip", "service").join(
        informed.select("ip", "session_id", "known"), ["ip", "session_id"]
    )
    scored = with_catalog_rule(current, catalog).withColumn(
        "malicious_reports", F.coalesce("known.malicious_reports", F.lit(0))
    )
    return scored.withColumn("risk_score", risk_score("bonus", "malicious_reports")).select(
        "record_id",
        "session_id",
        "ip",
        "known.fetched_at",
        "malicious_reports",
        "risk_score",
        severity("risk_score").alias("severity"),
    )


def host_exposure_score(runs: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every host of a known session, ranked by its worst service in its latest session, its reputation and its exposure.

    ``score`` is the risk plus a share below one that grows with the days from
    the host's first session to its latest: days only decide among equal risks.
    """
    keyed = with_catalog_rule(records.select("ip", "session_id", "service", "malicious_reports"), catalog)
    worst = F.min(F.struct((-F.col("bonus")).alias("less_bonus"), "service_key"))
    seen = keyed.groupBy("ip", "session_id").agg(worst.alias("worst"), F.max("malicious_reports").alias("malicious"))
    dated = seen.join(runs.select("session_id", "started_at"), "session_id")
    hosts = dated.groupBy("ip").agg(
        F.max_by("worst", F.struct("started_at", "session_id")).alias("worst"),
        F.max("malicious").alias("malicious"),
        (F.datediff(F.max("started_at"), F.min("started_at")) + 1).alias("days_exposed"),
    )
    scored = hosts.withColumn("risk", risk_score(-F.col("worst.less_bonus"), "malicious")).select(
        "ip",
        F.col("worst.service_key").alias("worst_service"),
        "malicious",
        "days_exposed",
        "risk",
        (F.col("risk") + 1 - 1 / F.col("days_exposed")).alias("score"),
    )
    ranked = ranks(scored, [], [F.col("score").desc(), F.col("malicious").desc(), F.col("ip").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), *scored.columns)


def session_diff_report(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Hosts that appeared or disappeared between a session and the one before it over the same set of targets.

    Sessions without records don't take part: their scan may have failed.
    """
    hosts = records.groupBy("session_id", "ip").agg(F.max("risk_score").alias("max_risk"))
    filled = runs.join(hosts.select("session_id"), "session_id", "left_semi")
    over = filled.select("session_id", "started_at", F.sort_array(F.array_distinct("targets")).alias("over"))
    placed = ranks(over, ["over"], [F.col("started_at").asc(), F.col("session_id").asc()], "at")
    previous = placed.select("over", (F.col("at") + 1).alias("at"), F.col("session_id").alias("prev_session_id"))
    pairs = placed.join(previous, ["over", "at"]).select("session_id", "prev_session_id")

    earlier = hosts.select(F.col("session_id").alias("prev_session_id"), "ip")
    appeared = hosts.join(pairs, "session_id").join(earlier, ["prev_session_id", "ip"], "left_anti")
    gone = earlier.join(pairs, "prev_session_id").join(hosts, ["session_id", "ip"], "left_anti")
    columns = ["session_id", "prev_session_id", "ip", "change", "max_risk"]
    return appeared.withColumn("change", F.lit("appeared")).select(*columns).unionByName(
        gone.withColumns({"change": F.lit("disappeared"), "max_risk": F.lit(None).cast("double")}).select(*columns)
    )
