"""Person records: typed loading, the age filter, validation and per-source summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import format_person
from linetally.operators import distinct_by
from linetally.sources import read_table

SOURCE_COLLECTION_SQL = """
SELECT DISTINCT person_id, name, age, source FROM people
"""

FILTER_MIN_AGE_SQL = """
SELECT DISTINCT person_id, name, age FROM people WHERE age >= 18
"""

ADULT_FILTER_JOB_SQL = """
SELECT DISTINCT person_id, name, age, name || ': age ' || CAST(age AS VARCHAR) AS out
FROM people WHERE age >= 18
"""

PEOPLE_VALIDATION_SQL = r"""
SELECT DISTINCT person_id,
  CASE WHEN name IS NULL OR regexp_full_match(name, '[ \t]*') THEN 'missing_name'
       WHEN age IS NULL THEN 'missing_age'
       WHEN age < 0 OR age > 130 THEN 'bad_age' ELSE 'ok' END AS status
FROM people
"""

ADULTS_BY_SOURCE_SQL = """
WITH p AS (SELECT DISTINCT person_id, age, source FROM people)
SELECT source, count(*)::BIGINT AS persons,
       count(*) FILTER (WHERE age >= 18)::BIGINT AS adults,
       count(*) FILTER (WHERE age < 18)::BIGINT AS minors,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS no_age
FROM p GROUP BY 1
"""


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person_id (repeated rows are identical copies), read with a declared schema."""
    return distinct_by(read_table(spark, data_dir, "people"), ["person_id"])


def source_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records as a bounded typed collection: names and ages exactly as stored."""
    return people(spark, data_dir).select("person_id", "name", "age", "source")


def at_least(df: DataFrame, min_age: int = 18, column: str = "age") -> DataFrame:
    """Rows whose age is at least ``min_age`` (boundary included); a null age never passes."""
    return df.filter(F.col(column) >= F.lit(min_age))


def adults(spark: SparkSession, data_dir: str, min_age: int = 18) -> DataFrame:
    """Distinct person records aged ``min_age`` or more.

    Copies of a record are identical, so the age test runs before the dedupe: the bound reaches
    the Parquet scan and rejected rows are never shuffled.
    """
    return distinct_by(at_least(read_table(spark, data_dir, "people"), min_age), ["person_id"])


def filter_min_age(spark: SparkSession, data_dir: str, min_age: int = 18) -> DataFrame:
    """Person records aged ``min_age`` or more, boundary included, no upper bound."""
    return adults(spark, data_dir, min_age).select("person_id", "name", "age")


def adults_rendered(spark: SparkSession, data_dir: str, min_age: int = 18) -> DataFrame:
    """Adults with their 'Name: age N' text form (null when the name is null)."""
    adults_ = adults(spark, data_dir, min_age)
    return adults_.select("person_id", "name", "age", format_person("name", "age").alias("out"))


def validation_status(df: DataFrame, max_age: int = 130) -> DataFrame:
    """Add status: the first failing rule of missing_name, missing_age, bad_age, else 'ok'."""
    name = F.col("name")
    age = F.col("age")
    status = (
        F.when(name.isNull() | name.rlike(r"\A[ \t]*\z"), F.lit("missing_name"))
        .when(age.isNull(), F.lit("missing_age"))
        .when((age < 0) | (age > F.lit(max_age)), F.lit("bad_age"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status)


def people_validation(spark: SparkSession, data_dir: str, max_age: int = 130) -> DataFrame:
    """Status of every person record; the job variant also routes rows to clean and quarantine tables."""
    return validation_status(people(spark, data_dir), max_age).select("person_id", "status")


def adults_by_source(spark: SparkSession, data_dir: str, min_age: int = 18) -> DataFrame:
    """Per record source: persons, adults, minors (negatives included) and persons without an age."""
    p = people(spark, data_dir)
    age = F.col("age")
    return p.groupBy("source").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(age >= F.lit(min_age)).alias("adults"),
        F.count_if(age < F.lit(min_age)).alias("minors"),
        F.count_if(age.isNull()).alias("no_age"),
    )
