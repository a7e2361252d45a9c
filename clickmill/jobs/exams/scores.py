"""Compute weighted exam totals for students below an age limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source


def total_scores(
    spark: SparkSession,
    students: Source,
    exam_results: Source,
    age_limit: int = 20,
    pass_mark: float = 60.0,
) -> DataFrame:
    """Sum the weighted scores of each student below `age_limit`, over exams with `score1` above `pass_mark`.

    Exam results are aggregated before the join, so both sides have one row per student.
    """
    passed_exams_df = exam_results.read(spark).filter(F.col("score1") > pass_mark)
    totals_df = passed_exams_df.groupBy("student_id").agg(
        F.expr("sum(score1 * 0.7 + score2 * 0.3) AS total_score")
    )
    eligible_students_df = students.read(spark).filter(F.col("age") < age_limit)
    return eligible_students_df.select("student_id", "student_name").join(
        totals_df, "student_id"
    )


def weighted_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted totals of the stored exam results."""
    return total_scores(
        spark,
        create_parquet_source(data_dir, "students"),
        create_parquet_source(data_dir, "exam_results"),
    )
