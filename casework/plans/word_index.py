"""A search index over the free text of all cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def case_word_index(case_event: DataFrame, lab_analysis: DataFrame) -> DataFrame:
    """For every word, the cases whose event notes or lab findings hold it: (word, case_id, n_texts, n_mentions).

    Words are runs of letters, combining marks and digits of any script, in lower case. Re-sent
    events and analyses count once. The words of a text are sorted where the text is, so that its first mention of
    each is known and both counts come from one grouping, summed up before the shuffle.
    """

    def texts(table: DataFrame, key: str, text: str) -> DataFrame:
        once = table.where(F.col(text).isNotNull()).groupBy(key).agg(F.max(F.struct("case_id", text)).alias("t"))
        return once.select("t.case_id", F.col(f"t.{text}").alias("text"))

    every = texts(case_event, "case_event_id", "notes").unionByName(texts(lab_analysis, "analysis_id", "findings"))
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{Nd}]+"), lambda w: w != "")
    first = F.transform("words", lambda w, i: F.struct(w.alias("word"), (~w.eqNullSafe(F.get("words", i - 1))).cast("long").alias("first")))
    return (
        every.select("case_id", F.array_sort(words).alias("words"))
        .select("case_id", F.explode(first).alias("w"))
        .groupBy("w.word", "case_id")
        .agg(F.sum("w.first").alias("n_texts"), F.count(F.lit(1)).alias("n_mentions"))
    )


CASE_WORD_INDEX_SQL = r"""
WITH texts AS (
  SELECT DISTINCT 'event' AS kind, case_event_id AS id, case_id, notes AS text FROM case_event
  UNION ALL SELECT DISTINCT 'analysis', analysis_id, case_id, findings FROM lab_analysis),
mentions AS (SELECT kind, id, case_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM texts)
SELECT word, case_id, count(DISTINCT (kind, id)) AS n_texts, count(*) AS n_mentions FROM mentions GROUP BY word, case_id
"""
