"""Changing keys without two rows ending up under the same one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.sources.snapshots import stored

SEVERAL, TWICE, TAKEN = "several new ids", "asked for twice", "already taken"


class KeyCollision(RuntimeError):
    """Some keys can't change as asked; nothing was written."""


def settle_key_changes(present: DataFrame, asked: DataFrame) -> DataFrame:
    """Decide every requested change of a key: ``old``, ``new`` (null if refused), ``reason`` (null if granted).

    ``present`` has the existing keys in one column, ``asked`` the pairs (old, new). Keys may be
    passed on and swapped: a key is only taken if its holder keeps it, having asked for
    no other or been refused. So a refusal runs back along the chain of those who wait
    for each other's keys. Each round doubles the distance that is looked ahead; a chain
    of a million keys takes twenty rounds. Chains that close are granted.
    """
    pairs = asked.toDF("old", "new").where("old is not null and new is not null").distinct()
    several = pairs.groupBy("old").agg(F.min("new").alias("new"), (F.count("*") > 1).alias("several"))
    twice = pairs.groupBy("new").count().where("count > 1").select(F.col("new").alias("wanted"), F.lit(True).alias("twice"))
    reason = F.when(F.col("several"), SEVERAL).when(F.col("twice"), TWICE)
    judged = stored(several.join(twice, F.col("new") == F.col("wanted"), "left").select("old", "new", reason.alias("reason")), "key_requests")

    held = present.toDF("holder").distinct().join(judged.where("reason is null").select(F.col("old").alias("holder"), F.lit(True).alias("moves")), "holder", "left")
    # Where each request leads: to a free key, to one that stays, or (null) to the holder of another request.
    end = F.when(F.col("holder").isNull(), "free").when(F.col("moves").isNull(), "taken")
    ahead = judged.where("reason is null").join(held, F.col("new") == F.col("holder"), "left")
    ahead = stored(ahead.select("old", F.col("new").alias("at"), end.alias("end")), "key_chains")
    waiting, before = ahead.where("end is null").count(), None
    while waiting and waiting != before:
        further = ahead.select(F.col("old").alias("at"), F.col("at").alias("next"), F.col("end").alias("next_end"))
        moved = ahead.where("end is null").join(further, "at").select("old", F.col("next").alias("at"), F.col("next_end").alias("end"))
        ahead = stored(ahead.where("end is not null").unionByName(moved), "key_chains")
        before, waiting = waiting, ahead.where("end is null").count()
    taken = ahead.where("end = 'taken'").select("old", F.lit(TAKEN).alias("taken"))
    settled = judged.join(taken, "old", "left").withColumn("reason", F.coalesce("reason", "taken"))
    return settled.select("old", F.when(F.col("reason").isNull(), F.col("new")).alias("new"), "reason")


def refuse_collisions(settled: DataFrame, shown: int = 20) -> None:
    """Raise if any change was refused; the message lists the first keys."""
    refused = settled.where("reason is not null").orderBy("old").limit(shown).collect()
    if refused:
        raise KeyCollision("nothing was written; keys that can't change: " + ", ".join(f"{r.old} ({r.reason})" for r in refused))
