"""Navigation state from section visibility observations.

Each batch of observations of a session elects the most visible
intersecting section; the active section follows the latest batch with a
non-empty winner and starts as ``home``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.predicates import present_text
from tallyframe.operators.ordered import carry_last
from tallyframe.operators.picking import pick_one
from tallyframe.sources.tables import read_table

# Section that is active before any batch has a winner.
INITIAL_SECTION = "home"
# Batches per scan chunk when carrying the active section forward.
BATCH_CHUNK = 4096


def section_winners_of(events: DataFrame) -> DataFrame:
    """Per (session_id, batch_seq): highest ratio among intersecting rows,
    null ratio lowest, ties to the lowest obs_id."""
    competing = events.where(F.col("is_intersecting"))
    order = [F.col("ratio").isNotNull(), F.coalesce(F.col("ratio"), F.lit(0.0)), -F.col("obs_id")]
    picked = pick_one(competing, ["session_id", "batch_seq"], order, highest=True,
                      carry=["target_id", "ratio"])
    return picked.select("session_id", "batch_seq", F.col("target_id").alias("winner_id"), "ratio")


def section_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    return section_winners_of(read_table(spark, base_dir, "view_events"))


def active_section_of(events: DataFrame, initial: str = INITIAL_SECTION) -> DataFrame:
    batches = events.select("session_id", "batch_seq").distinct()
    winners = section_winners_of(events).where(present_text(F.col("winner_id")))
    state = batches.join(winners.select("session_id", "batch_seq", "winner_id"),
                         ["session_id", "batch_seq"], "left")
    carried = carry_last(state, ["session_id"], "batch_seq", "winner_id",
                         F.floor(F.col("batch_seq") / BATCH_CHUNK), "active", "prev_active")
    active = F.coalesce(F.col("active"), F.lit(initial))
    previous = F.coalesce(F.col("prev_active"), F.lit(initial))
    return carried.select("session_id", "batch_seq", active.alias("active"),
                          (active != previous).alias("changed"))


def active_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active section after every batch of every session, and whether it changed."""
    return active_section_of(read_table(spark, base_dir, "view_events"))


SECTION_WINNERS_SQL = """
SELECT session_id, batch_seq, winner_id, ratio FROM (
  SELECT session_id, batch_seq, target_id AS winner_id, ratio,
         row_number() OVER (PARTITION BY session_id, batch_seq
                            ORDER BY ratio DESC NULLS LAST, obs_id) AS rn
  FROM view_events WHERE is_intersecting) WHERE rn = 1
"""

ACTIVE_SECTION_SQL = f"""
WITH w AS ({SECTION_WINNERS_SQL}),
b AS (SELECT DISTINCT session_id, batch_seq FROM view_events),
s AS (
  SELECT b.session_id, b.batch_seq,
         coalesce(last(CASE WHEN w.winner_id <> '' THEN w.winner_id END IGNORE NULLS) OVER (
           PARTITION BY b.session_id ORDER BY b.batch_seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '{INITIAL_SECTION}') AS active
  FROM b LEFT JOIN w USING (session_id, batch_seq))
SELECT session_id, batch_seq, active,
       active <> coalesce(lag(active) OVER (PARTITION BY session_id ORDER BY batch_seq),
                          '{INITIAL_SECTION}') AS changed
FROM s
"""
