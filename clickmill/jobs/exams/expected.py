"""Expected results of the exam report, as DuckDB SQL."""

WEIGHTED_TOTALS = """
SELECT student_id, student_name, sum(score1 * 0.7 + score2 * 0.3) AS total_score
FROM students JOIN exam_results USING (student_id)
WHERE age < 20 AND score1 > 60.0
GROUP BY ALL
"""
