"""Save the sound observations of poll runs that the quality gate turned down whole.

A recovered run gets a load of its own, which the ledger then names as the run's current one. Until that entry is
written readers see the run as failed, so a recovery that was interrupted can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.joins import broadcast_if_small
from stratus.operators.quality import ingest_rules
from stratus.plans.ingest import DONE, REJECT_NAMES, append_ledger, classified_runs, current_loads, ledger_rows, read_ledger, write_by_load
from stratus.plans.storage import LOAD_KEY, append_load, with_defaults


def recover_failed_runs(spark: SparkSession, responses: DataFrame, raw_path: str, ledger_path: str, rejects_path: str,
                        written_at=None) -> DataFrame:
    """Store what is within range of every failed run, and the rest beside the run's rejects with the rule it broke.

    Runs that passed are not touched, and a second call finds nothing to do. Returns one row per recovered
    run: ``run_hour``, ``responses``, ``good``, ``rejected``, ``failed_rules`` and ``rows_written``; ``good`` less
    ``rows_written`` were set aside.
    """
    written_at = written_at or dt.datetime.now(dt.timezone.utc)
    failed = current_loads(read_ledger(spark, ledger_path)).where(~F.col("passed")).select("run_hour").checkpoint(eager=True)
    broken = F.coalesce(*[F.when(r.failing, F.lit(f"{r.rule}:{r.column_name}")) for r in ingest_rules() if r.rule == "in_range"])
    runs = (classified_runs(responses).join(broadcast_if_small(failed), "run_hour", "left_semi")
            .withColumn("broken_rule", broken).checkpoint(eager=True))
    good, sound = F.col("reject_reason").isNull(), F.col("broken_rule").isNull()
    reports = runs.groupBy("run_hour").agg(
        F.count("*").alias("responses"), F.count_if(good).alias("good"), F.count_if(~good).alias("rejected"),
        F.array_sort(F.collect_set("broken_rule")).alias("failed_rules"), F.count_if(good & sound).alias("rows_written"))
    reports = reports.checkpoint(eager=True)
    if reports.isEmpty():
        return reports
    load_id = f"recovered-{uuid.uuid4().hex}"
    set_aside = (runs.withColumn("reject_reason", F.coalesce("reject_reason", "broken_rule")).where(~good)
                 .select(*REJECT_NAMES, "run_hour", F.lit(load_id).alias(LOAD_KEY)))
    write_by_load(set_aside, rejects_path)
    append_load(with_defaults(runs.where(good & sound), written_at), raw_path, load_id, keep=["run_hour"])
    append_ledger(ledger_rows(reports.withColumns({"load_id": F.lit(load_id), "passed": F.lit(True)}), DONE, written_at), ledger_path)
    return reports
