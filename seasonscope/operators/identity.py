"""Telling people apart who share a name.

Neither feed has player ids.  A year of birth, season minus age, separates most
namesakes: one league, name and year of birth is taken as one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import TOTAL_TEAM
from .cleaning import strip_name_marker


def person_registry(*records: DataFrame) -> DataFrame:
    """One row per person over season records of one or more feeds (columns league,
    name, year, age and team): first and last year, number of seasons, teams, and
    how many others are known under the same league and name.

    Records without age are not assigned to anybody: they form one row per league and
    name, without birth_year.  Repeated records change nothing; records without a name
    are left out.
    """
    person = ["league", "name", "birth_year"]
    rows = [strip_name_marker(r).select("league", "name", (F.col("year") - F.col("age")).alias("birth_year"), "year", "team")
            for r in records]
    together = rows[0]
    for other in rows[1:]:
        together = together.unionByName(other)
    people = together.where(F.col("name").isNotNull()).groupBy(*person).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.size(F.collect_set("year")).cast("long").alias("seasons"),
        F.sort_array(F.collect_set(F.when(F.col("team") != TOTAL_TEAM, F.col("team")))).alias("teams"))
    known = F.count("birth_year").over(Window.partitionBy("league", "name"))
    return people.withColumn("namesakes", known - F.col("birth_year").isNotNull().cast("long"))
